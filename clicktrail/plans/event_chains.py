"""Chains of app events that many visitors go through.

A chain can only be frequent if the parts it consists of are. So frequent chains of one length are
joined where they overlap in a session, and only these longer ones are counted, until
none is frequent any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.times import lenient_epoch_millis
from clicktrail.operators.joins import lookup
from clicktrail.plans.click_paths import visitor_click_paths
from clicktrail.session import checkpointed, fresh_dir
from clicktrail.sources.layouts import APP_LOG, parse_lines

LEAST_VISITORS = 2
LEAST_PERCENT = 1
CHAINS = "chain string, n_events int, n_visitors bigint, share double"


def session_events(app_lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Named events of known visitors as ``visitor_id``, ``session``, ``step`` (from 1) and ``name``.

    Events equal in visitor, time and name are one; a pause of over half an hour opens a session.
    """
    events = parse_lines(app_lines, APP_LOG, names=("visitor_id", "event_time", "event_code"))
    named = lookup(events, dictionary, "event_code", "event_name").where("event_name != ''")
    timed = named.select("visitor_id", lenient_epoch_millis("event_time").alias("event_ms"), F.col("event_name").alias("cur_url"), F.lit("").alias("to_url"))
    paths = visitor_click_paths(timed)
    return paths.select("visitor_id", F.col("session_start_ms").alias("session"), "step", F.col("cur_url").alias("name"))


def frequent_chains(events: DataFrame, least_visitors: int = LEAST_VISITORS, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Every chain of two or more events that at least so many visitors have, and so many percent of them.

    A visitor counts once for a chain. ``share`` is taken of all visitors with events.
    """
    spark = events.sparkSession
    # Each row is the chain of the current length that begins at this step.
    begun = checkpointed(events.select("visitor_id", "session", "step", F.col("name").alias("chain"), F.col("name").alias("last")))
    n_all = begun.select(F.count_distinct("visitor_id")).first()[0]
    found, length = spark.createDataFrame([], CHAINS), 1
    while True:
        visitors = begun.select("chain", "visitor_id").distinct().groupBy("chain").agg(F.count(F.lit(1)).alias("n_visitors"))
        enough = (F.col("n_visitors") >= least_visitors) & (100 * F.col("n_visitors") >= least_percent * n_all)
        # Stored as files, so Spark knows their size and sends the chains to all tasks only while they are few.
        path = fresh_dir(spark, "frequent-chains")
        visitors.where(enough).write.parquet(path)
        frequent = spark.read.schema(visitors.schema).parquet(path)
        if frequent.isEmpty():
            return found
        if length > 1:
            share = (F.col("n_visitors") / n_all).alias("share")
            found = found.unionByName(frequent.select("chain", F.lit(length).alias("n_events"), "n_visitors", share))
        kept = begun.join(frequent, "chain", "left_semi")
        # The chain that begins one step later ends with the event that follows this one.
        following = kept.select("visitor_id", "session", (F.col("step") - 1).alias("step"), F.col("last").alias("next"))
        longer = kept.join(following, ["visitor_id", "session", "step"])
        begun = checkpointed(longer.select("visitor_id", "session", "step", F.concat_ws("\t", "chain", "next").alias("chain"), F.col("next").alias("last")))
        length += 1
