"""Grouped metrics: counters per group scored with guarded measures.

Counters are summed per group in one partial-then-final aggregation, and the
per-group table is checkpointed in the shared checkpoint folder: the raw
report is read once, and the min-max bounds (scalar subqueries Spark runs once
and inlines) and the scores read the small checkpointed table. No row is joined
or moved to one partition to apply the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.measures import difference, min_max_score, min_max_score_float, quotient, rate
from clicktrail.functions.times import day_text, lenient_epoch_millis
from clicktrail.plans.journey import is_bounce
from clicktrail.session import checkpointed


def query_metrics(clean: DataFrame) -> DataFrame:
    """Per query: summed searches, bounces and clicks, scored with the guarded measures."""
    sums = checkpointed(
        clean.groupBy("query").agg(
            F.sum(F.col("searches").cast("bigint")).alias("searches"),
            F.sum(F.col("bounces").cast("bigint")).alias("bounces"),
            F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        )
    )
    low = sums.select(F.min("searches")).scalar()
    high = sums.select(F.max("searches")).scalar()
    return sums.select(
        "query",
        "searches",
        "bounces",
        "clicks",
        difference("clicks", "bounces").alias("net_clicks"),
        quotient("clicks", "searches").alias("clicks_per_search"),
        rate("bounces", "searches").alias("bounce_rate"),
        min_max_score(F.col("searches"), low, high).alias("search_score"),
    )


def platform_metrics(clean: DataFrame) -> DataFrame:
    """Per (stat_date, platform): rows, summed counters, click-through and conversion rates."""
    sums = clean.groupBy("stat_date", "platform").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("searches").cast("bigint")).alias("searches"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
        F.sum(F.col("orders").cast("bigint")).alias("orders"),
    )
    return sums.select(
        "stat_date",
        "platform",
        "n_rows",
        "searches",
        "clicks",
        "orders",
        rate("clicks", "searches").alias("ctr"),
        rate("orders", "clicks").alias("conversion"),
    )


def _finite(c: str) -> F.Column:
    x = F.col(c)
    return ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))


def query_scores(clean: DataFrame) -> DataFrame:
    """Per query: mean finite score and total finite gmv, each min-max scored across queries."""
    per_query = checkpointed(
        clean.groupBy("query")
        .agg(
            F.avg(F.when(_finite("score"), F.col("score").cast("double"))).alias("_avg"),
            F.coalesce(F.sum(F.when(_finite("gmv"), F.col("gmv").cast("double"))), F.lit(0.0)).alias("total_gmv"),
        )
        .select(
            "query",
            F.coalesce(F.col("_avg").cast("float"), F.lit(float("nan")).cast("float")).alias("avg_score"),
            "total_gmv",
        )
    )
    not_nan_score = F.when(~F.isnan("avg_score"), F.col("avg_score"))
    score_low = per_query.select(F.min(not_nan_score)).scalar()
    score_high = per_query.select(F.max(not_nan_score)).scalar()
    gmv_low = per_query.select(F.min("total_gmv")).scalar()
    gmv_high = per_query.select(F.max("total_gmv")).scalar()
    return per_query.select(
        "query",
        "avg_score",
        "total_gmv",
        min_max_score_float(F.col("avg_score"), score_low, score_high).alias("score_norm"),
        min_max_score_float(F.col("total_gmv"), gmv_low, gmv_high, precision="double").alias("gmv_norm"),
    )


def report_audit(clean: DataFrame, bounce_lines: DataFrame) -> DataFrame:
    """The report's searches and bounces against the bounce log's, per day, query and platform.

    Report rows of one ``stat_id`` are copies and count once. A side that lacks a key has NULL
    counts, and its row never agrees. Both sides are summed in one shuffle, not joined.
    """
    keys = ("stat_date", "query", "platform")
    report = clean.dropDuplicates(["stat_id"]).select(
        *keys, F.col("searches").cast("bigint").alias("report_searches"), F.col("bounces").cast("bigint").alias("report_bounces")
    )
    log = bounce_lines.select(
        day_text(lenient_epoch_millis("event_time")).alias("stat_date"), "query", "platform",
        F.lit(1).cast("bigint").alias("log_searches"), is_bounce("bounce").cast("bigint").alias("log_bounces"),
    )
    counts = ("report_searches", "log_searches", "report_bounces", "log_bounces")
    sums = report.unionByName(log, allowMissingColumns=True).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))
    same = (F.col("report_searches") == F.col("log_searches")) & (F.col("report_bounces") == F.col("log_bounces"))
    return sums.withColumn("agrees", F.coalesce(same, F.lit(False)))
