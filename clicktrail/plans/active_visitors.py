"""Active visitors of any span of days, from small stored daily summaries.

A summary is a sketch of a day's visitors: a few kilobytes, however many there are. Sketches can be
merged, and a visitor seen in several of them counts once. So new lines, late ones too, only
add sketches, and no log is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.times import MS_PER_DAY, day_text, lenient_epoch_millis
from clicktrail.operators.joins import bucket
from clicktrail.sources.layouts import APP_LOG, parse_lines

# 2 to this power cells: counts are off by 0.8% on average.
SKETCH_BITS = 14
SPANS = (1, 7, 30)
SUMMARY_SCHEMA = "day bigint, visitors binary"


def daily_summaries(app_lines: DataFrame) -> DataFrame:
    """A sketch of the known visitors of each UTC day; lines without a readable time don't count."""
    events = parse_lines(app_lines, APP_LOG, names=("visitor_id", "event_time")).withColumn("ms", lenient_epoch_millis("event_time"))
    known = events.where("visitor_id != '' and ms != 0")
    return known.groupBy(bucket(F.col("ms"), MS_PER_DAY).alias("day")).agg(F.hll_sketch_agg("visitor_id", SKETCH_BITS).alias("visitors"))


def add_lines(app_lines: DataFrame, summaries: str) -> None:
    """Adds new log lines to the stored ``summaries``. Adding lines twice changes no count."""
    daily_summaries(app_lines).coalesce(1).write.mode("append").parquet(summaries)


def merged_summaries(spark: SparkSession, summaries: str) -> DataFrame:
    """One summary for each day. Write it to a new folder from time to time, to go on from there."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)
    return stored.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))


def active_visitors(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each day with a summary, the visitors of the 1, 7 and 30 days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ahead")
    reached = summaries.select("day", "visitors", ahead).withColumn("end", F.col("day") + F.col("ahead"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < span, F.col("visitors")))).alias(f"visitors_{span}d") for span in spans
    ]
    days = reached.groupBy("end").agg(F.min("ahead").alias("nearest"), *counts).where("nearest = 0")
    return days.select(day_text(F.col("end") * MS_PER_DAY).alias("day"), *(f"visitors_{span}d" for span in spans))
