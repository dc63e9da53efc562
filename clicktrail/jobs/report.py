"""Search-report cleaning and metrics over a folder holding the raw per-query report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans import cleaning as C
from clicktrail.plans import metrics as M
from clicktrail.plans.journey import guarded_bounce_lines
from clicktrail.session import fresh_dir
from clicktrail.sources.tables import BOUNCE_LINES, SEARCH_STATS_RAW, read_table


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The typed report, as a plan (not written)."""
    return C.clean_table(read_table(spark, folder, SEARCH_STATS_RAW), C.SEARCH_STATS_RULES)


def run_clean_table(df: DataFrame, output: str) -> None:
    """The table-cleaning job: types ``df`` by the report rules and writes Parquet to ``output``."""
    C.clean_table(df, C.SEARCH_STATS_RULES).write.mode("errorifexists").parquet(output)


def clean_search_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The typed report, written as a Parquet table in the working folder and read back."""
    out = fresh_dir(spark, "clean_search_stats")
    run_clean_table(read_table(spark, folder, SEARCH_STATS_RAW), out)
    return spark.read.parquet(out)


def search_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and bounces of the report against those of the bounce log, per day, query and platform."""
    return M.report_audit(cleaned(spark, folder), guarded_bounce_lines(read_table(spark, folder, BOUNCE_LINES, "line")))


def search_stats_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per checked report column, NULL values and values that fell back to 0."""
    return C.reject_report(read_table(spark, folder, SEARCH_STATS_RAW), C.SEARCH_STATS_RULES)


def query_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per query scored with the guarded rate, difference, quotient and min-max score."""
    return M.query_metrics(cleaned(spark, folder))


def platform_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counters per platform with guarded click-through and conversion rates."""
    return M.platform_metrics(cleaned(spark, folder))


def query_scores_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Mean finite score and total finite gmv per query, each min-max scored across queries."""
    return M.query_scores(cleaned(spark, folder))
