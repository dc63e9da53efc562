"""The hour at which a query's bounce rate changed most clearly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import MS_PER_HOUR, hour_start_text, lenient_epoch_millis
from clicktrail.operators.joins import bucket
from clicktrail.plans.journey import guarded_bounce_lines, is_bounce

# Scores this near to each other are equal.
TIE = 1e-6


def _surprise(observed: Column, lines: Column, rate: Column) -> Column:
    """One count's part of the score; none if nothing was observed."""
    return F.when(observed > 0, observed * F.log(observed / (lines * rate))).otherwise(0.0)


def bounce_rate_shifts(bounce_lines: DataFrame) -> DataFrame:
    """Per query the hour that best parts its lines into two bounce rates, with the counts on both sides.

    ``score`` is the likelihood-ratio statistic of two rates against one; of equal scores the
    earliest hour counts. Lines are counted by hour first, so a popular query is a short series.
    A query with lines in one hour only has no shift.
    """
    lines = guarded_bounce_lines(bounce_lines).select("query", lenient_epoch_millis("event_time").alias("ms"), is_bounce("bounce").alias("bounced"))
    hours = lines.where("ms != 0").groupBy("query", bucket(F.col("ms"), MS_PER_HOUR).alias("hour"))
    hours = hours.agg(F.count(F.lit(1)).alias("lines"), F.count_if("bounced").alias("bounces"))
    query = Window.partitionBy("query")
    earlier = query.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    parted = hours.withColumns({f"{name}_before": F.sum(name).over(earlier) for name in ("lines", "bounces")})
    parted = parted.withColumns({f"{name}_after": F.sum(name).over(query) - F.col(f"{name}_before") for name in ("lines", "bounces")})
    parted = parted.where("lines_before is not null")
    rate = (F.col("bounces_before") + F.col("bounces_after")) / (F.col("lines_before") + F.col("lines_after"))
    score = F.lit(0.0)
    for side in ("before", "after"):
        n, bounces = F.col(f"lines_{side}"), F.col(f"bounces_{side}")
        score = score + _surprise(bounces, n, rate) + _surprise(n - bounces, n, 1 - rate)
    scored = parted.withColumn("score", F.greatest(2 * score, F.lit(0.0)))
    best = scored.withColumn("best", F.max("score").over(query)).where(F.col("score") >= F.col("best") - TIE)
    counts = ("lines_before", "bounces_before", "lines_after", "bounces_after")
    first = best.groupBy("query").agg(F.min(F.struct("hour", *counts, "score")).alias("shift"))
    return first.select(
        "query", hour_start_text(F.col("shift.hour") * MS_PER_HOUR).alias("shift_at"), *(f"shift.{name}" for name in counts),
        F.round("shift.score", 6).alias("score"),
    )
