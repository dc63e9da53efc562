"""Ad spend: what clicks cost per slot, and which search brought each click.

A click is credited to the visitor's last search before it. Searches and clicks are merged into
one time line per visitor, cut into pieces as long as the credit window, so the last search is
found in one pass over a piece and a crawler's clicks spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import lenient_epoch_millis
from clicktrail.operators.joins import bucket
from clicktrail.plans.journey import guarded_bounce_lines
from clicktrail.sources.layouts import AD_LOG, parse_lines

COST_PATTERN = r"\A-?[0-9]{1,12}(?:\.[0-9]{1,4})?\z"
CREDIT_MS = 1_800_000


def _cost(text: str) -> Column:
    """The cost in a well-formed text, else NULL."""
    return F.when(F.col(text).rlike(COST_PATTERN), F.col(text).try_cast("decimal(16,4)"))


def _total(cost: Column) -> Column:
    return F.coalesce(F.sum(cost), F.lit(0)).cast("decimal(38,4)")


def cost_by_slot(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Clicks and spend per slot and ad in two copies of the ad log, and the change in spend.

    Malformed costs count as 0 and are reported as ``unpriced_clicks``.
    """
    copies = [
        parse_lines(lines, AD_LOG, names=("slot", "ad_id", "cost")).withColumn("is_new", F.lit(is_new))
        for lines, is_new in ((old_lines, False), (new_lines, True))
    ]
    clicks = copies[0].unionByName(copies[1]).withColumn("cost", _cost("cost"))
    sums = clicks.groupBy("slot", "ad_id").agg(
        F.count_if(~F.col("is_new")).alias("old_clicks"),
        F.count_if("is_new").alias("new_clicks"),
        _total(F.when(~F.col("is_new"), F.col("cost"))).alias("old_spend"),
        _total(F.when(F.col("is_new"), F.col("cost"))).alias("new_spend"),
        F.count_if(F.col("cost").isNull()).alias("unpriced_clicks"),
    )
    change = (F.col("new_spend") - F.col("old_spend")).cast("decimal(38,4)")
    return sums.select(
        "slot", "ad_id", "old_clicks", "new_clicks", "old_spend", "new_spend", change.alias("spend_diff"), "unpriced_clicks"
    )


def spend_by_search(ad_lines: DataFrame, bounce_lines: DataFrame, credit_ms: int = CREDIT_MS) -> DataFrame:
    """Clicks and spend per query whose search came at most ``credit_ms`` before the click.

    Clicks without such a search are summed under a NULL query. Of several queries searched at
    the same time, the smallest gets the credit. Empty visitors and unreadable times match nothing.
    """
    clicks = parse_lines(ad_lines, AD_LOG, names=("visitor_id", "event_time", "cost"))
    clicks = clicks.groupBy("visitor_id", lenient_epoch_millis("event_time").alias("ms")).agg(
        F.count(F.lit(1)).alias("n_clicks"), _total(_cost("cost")).alias("spend")
    )
    searches = guarded_bounce_lines(bounce_lines).select("visitor_id", lenient_epoch_millis("event_time").alias("ms"), "query")
    searches = searches.where((F.col("visitor_id") != "") & (F.col("ms") != 0)).groupBy("visitor_id", "ms").agg(F.min("query").alias("query"))
    own = bucket(F.col("ms"), credit_ms)
    # A search can be credited within its own piece of the time line and the next.
    found = searches.withColumn("piece", F.explode(F.array(own, own + 1))).select(
        "visitor_id", "piece", "ms", F.struct("ms", "query").alias("search")
    )
    timeline = clicks.withColumn("piece", own).unionByName(found, allowMissingColumns=True)
    so_far = Window.partitionBy("visitor_id", "piece").orderBy("ms")
    credited = timeline.withColumn("search", F.last("search", ignorenulls=True).over(so_far)).where("n_clicks is not null")
    in_time = (F.col("ms") != 0) & (F.col("ms") - F.col("search.ms") <= credit_ms)
    return credited.groupBy(F.when(in_time, F.col("search.query")).alias("query")).agg(
        F.sum("n_clicks").alias("n_clicks"), F.sum("spend").cast("decimal(38,4)").alias("spend")
    )
