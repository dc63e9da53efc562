"""What searchers do after a search: come back on later days, or try another query.

All plans read usable bounce-log lines of known visitors with a readable time. Repeated lines
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import MS_PER_DAY, day_text, lenient_epoch_millis
from clicktrail.operators.joins import bucket
from clicktrail.plans.journey import guarded_bounce_lines, is_bounce

REWRITE_MS = 1_800_000


def timed_searches(bounce_lines: DataFrame) -> DataFrame:
    """Searches of known visitors as ``visitor_id``, ``query``, ``ms`` and ``bounced``."""
    lines = guarded_bounce_lines(bounce_lines).where(F.col("visitor_id") != "")
    timed = lines.select("visitor_id", "query", lenient_epoch_millis("event_time").alias("ms"), is_bounce("bounce").alias("bounced"))
    return timed.where(F.col("ms") != 0)


def returning_searchers(bounce_lines: DataFrame) -> DataFrame:
    """How many visitors come back after each number of days, by first day and by whether they bounced on it.

    A visitor's lines are first reduced to one row per active day, and these to one list of days,
    so a busy visitor never needs more than one entry a day.
    """
    day = bucket(F.col("ms"), MS_PER_DAY).alias("day")
    days = timed_searches(bounce_lines).groupBy("visitor_id", day).agg(F.max("bounced").alias("bounced"))
    visitors = days.groupBy("visitor_id").agg(F.min(F.struct("day", "bounced")).alias("first"), F.collect_list("day").alias("days"))
    later = visitors.select("first.day", "first.bounced", F.explode("days").alias("active"))
    counts = later.groupBy("day", "bounced", (F.col("active") - F.col("day")).cast("int").alias("days_later")).agg(F.count(F.lit(1)).alias("n_visitors"))
    # A group has one row for each number of days, the first of them with all of its visitors.
    group = Window.partitionBy("day", "bounced").orderBy("days_later")
    share = F.col("n_visitors") / F.first("n_visitors").over(group)
    return counts.select(day_text(F.col("day") * MS_PER_DAY).alias("first_day"), "bounced", "days_later", "n_visitors", share.alias("share"))


def query_rewrites(bounce_lines: DataFrame, limit_ms: int = REWRITE_MS) -> DataFrame:
    """For every bounced query, the other queries that its visitors searched for next.

    The rewrite of a bounced search is the visitor's next search with another query within
    ``limit_ms``, and of several at one time the smallest. ``next_query`` is null without one.

    Each visitor's time line is cut into pieces of ``limit_ms``, and a piece also sees the next
    one. So each search finds its rewrite within its piece, and a busy visitor spreads over
    many tasks.
    """
    searches = timed_searches(bounce_lines).groupBy("visitor_id", "ms", "query").agg(F.max("bounced").alias("bounced"))
    own = bucket(F.col("ms"), limit_ms)
    searches = searches.withColumn("own", own).withColumn("piece", F.explode(F.array(own - 1, own)))

    # Of the searches at one time, only the two smallest queries can be a rewrite.
    at_once = Window.partitionBy("visitor_id", "piece", "ms").orderBy("query")
    moment = F.struct("ms", "query", "bounced")
    searches = searches.withColumns({"rank": F.row_number().over(at_once), "second": F.lead(moment).over(at_once)})
    first = F.when(F.col("rank") == 1, F.struct("ms", "query", "bounced", "second"))

    # From the latest time on: the next moment, and the next one that has another query than it.
    later = Window.partitionBy("visitor_id", "piece").orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, -1)
    searches = searches.withColumn("next", F.last(first, ignorenulls=True).over(later))
    other = F.when(
        F.col("rank") == 1,
        F.when(F.col("second").isNotNull(), F.col("second")).when(F.col("next.query") != F.col("query"), F.struct("next.ms", "next.query", "next.bounced")),
    )
    # While the same query goes on, what follows it stays the same.
    searches = searches.withColumn("other", F.last(other, ignorenulls=True).over(later))
    rewrite = F.when(F.col("next.query") != F.col("query"), F.struct("next.ms", "next.query", "next.bounced")).otherwise(F.col("other"))
    found = searches.where((F.col("own") == F.col("piece")) & F.col("bounced")).withColumn("rewrite", rewrite)
    found = found.withColumn("rewrite", F.when(F.col("rewrite.ms") - F.col("ms") <= limit_ms, F.col("rewrite")))
    return found.groupBy("query", F.col("rewrite.query").alias("next_query")).agg(
        F.count(F.lit(1)).alias("n_searches"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count_if(~F.col("rewrite.bounced")).alias("n_kept"),
    )
