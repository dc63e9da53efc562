"""Click paths: each visitor's steps from page to page, cut into sessions at long pauses.

A visitor's steps are ordered within short pieces of time only. What a piece needs to know of
the earlier ones (the last step's time, the open session's start and length) comes from a
summary of one row per piece, so even a crawler is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.joins import bucket

PAUSE_MS = 1_800_000
PIECE_MS = 3_600_000


def visitor_click_paths(clicks: DataFrame, pause_ms: int = PAUSE_MS, piece_ms: int = PIECE_MS) -> DataFrame:
    """Distinct steps of known visitors with their session's start and their place in it, from 1.

    ``clicks`` has ``visitor_id``, ``event_ms`` (0: unreadable, left out), ``cur_url`` and
    ``to_url``. A step more than ``pause_ms`` after the one before opens a new session.
    """
    columns = ("visitor_id", "event_ms", "cur_url", "to_url")
    steps = clicks.where((F.col("visitor_id") != "") & (F.col("event_ms") != 0)).select(*columns).distinct()
    steps = steps.withColumn("piece", bucket(F.col("event_ms"), piece_ms))
    in_piece = Window.partitionBy("visitor_id", "piece").orderBy("event_ms", "cur_url", "to_url")
    steps = steps.withColumns({"place": F.row_number().over(in_piece).cast("bigint"), "before": F.lag("event_ms").over(in_piece)})
    opened = F.when(F.col("event_ms") - F.col("before") > pause_ms, F.struct(F.col("event_ms").alias("ms"), F.col("place").alias("place")))
    steps = steps.withColumn("opened", opened)
    steps = steps.withColumn("start", F.last("opened", ignorenulls=True).over(in_piece))

    pieces = steps.groupBy("visitor_id", "piece").agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"), F.count(F.lit(1)).alias("n"), F.max("opened").alias("opened")
    )
    by_time = Window.partitionBy("visitor_id").orderBy("piece")
    pieces = pieces.withColumns({"steps_before": F.sum("n").over(by_time) - F.col("n"), "last_before": F.lag("last_ms").over(by_time)})

    def placed(ms: str, place: str | int) -> Column:
        """A session's start and the number of the visitor's steps before it."""
        offset = F.col(place) if isinstance(place, str) else F.lit(place)
        return F.struct(F.col(ms).alias("ms"), (F.col("steps_before") + offset - 1).alias("steps"))

    first_opens = F.col("last_before").isNull() | (F.col("first_ms") - F.col("last_before") > pause_ms)
    pieces = pieces.withColumn("at_first", F.when(first_opens, placed("first_ms", 1)))
    pieces = pieces.withColumn("at_last", F.when(F.col("opened").isNotNull(), placed("opened.ms", "opened.place")).otherwise(F.col("at_first")))
    earlier = F.last("at_last", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("visitor_id", "piece", "steps_before", F.coalesce("at_first", earlier).alias("carried"))

    session = F.when(F.col("start").isNotNull(), placed("start.ms", "start.place")).otherwise(F.col("carried"))
    found = steps.join(pieces, ["visitor_id", "piece"]).withColumn("session", session)
    step = F.col("steps_before") + F.col("place") - F.col("session.steps")
    return found.select("visitor_id", F.col("session.ms").alias("session_start_ms"), step.alias("step"), "event_ms", "cur_url", "to_url")
