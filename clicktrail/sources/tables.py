"""Named tables stored as Parquet under one folder.

A log exported as a table keeps one row per text line in a ``line`` column, so
the same parsing serves text files and tables. Only the columns a query uses
are read: Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs: the search bounce log, the app event log, two snapshots of the ad
# click log, the event-code dictionary, the watched search terms, broker
# messages of the click topics, and the per-query report.
BOUNCE_LINES = "bounce_lines"
APP_LINES = "app_lines"
AD_LOG_OLD = "ad_log_old"
AD_LOG_NEW = "ad_log_new"
EVENT_NAMES = "event_names"
WATCH_TERMS = "watch_terms"
CLIENT_MESSAGES = "client_messages"
SEARCH_STATS_RAW = "search_stats_raw"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str, partitions: int = 0) -> DataFrame:
    """Table ``name`` from ``folder``, narrowed to ``columns`` when given.

    ``partitions`` spreads a table whose files can't be split; 0 leaves it as it is read.
    """
    df = spark.read.parquet(table_path(folder, name))
    df = df.select(*columns) if columns else df
    return df.repartition(partitions) if partitions else df
