"""Click-stream tables over a folder holding a stored message table.

The stored table ``client_messages`` (topic, partition, offset, broker time,
value) is replayed as a stream through the same job that reads a live broker.
Each function runs the job until every stored message is consumed, in a fresh
output folder under the working folder, and returns what it committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.plans import click_paths, page_rank
from clicktrail.session import fresh_dir
from clicktrail.sources.tables import CLIENT_MESSAGES, read_table, table_path
from clicktrail.streaming import clicks as S
from clicktrail.streaming import history, visits


# The most a batch takes of the stored messages, however many files hold them.
BATCH_BYTES = 1 << 30


def _paths(spark: SparkSession, label: str) -> S.ClickPaths:
    root = fresh_dir(spark, label)
    return S.ClickPaths(root, f"{root}/checkpoints")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages as a stream, in batches of a bounded size."""
    return S.read_message_table(spark, table_path(folder, CLIENT_MESSAGES), bytes_per_batch=BATCH_BYTES)


def _run(spark: SparkSession, folder: str, label: str, platform: str | None) -> tuple[S.ClickPaths, DataFrame]:
    paths = _paths(spark, label)
    messages = _messages(spark, folder)
    S.run_click_stream(spark, messages, paths, platform)
    return paths, S.read_classified(spark, paths)


def click_stream_app(spark: SparkSession, folder: str) -> DataFrame:
    """App clicks normalised by the streaming job."""
    _, classified = _run(spark, folder, "click_stream_app", "app")
    return S.platform_clicks(classified, "app")


def click_stream_pc(spark: SparkSession, folder: str) -> DataFrame:
    """Web clicks normalised by the streaming job."""
    _, classified = _run(spark, folder, "click_stream_pc", "pc")
    return S.platform_clicks(classified, "pc")


def click_stream_miniapp(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-program clicks normalised by the streaming job."""
    _, classified = _run(spark, folder, "click_stream_miniapp", "miniapp")
    return S.platform_clicks(classified, "miniapp")


def click_stream_all_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """All three platforms' clicks in one table tagged by topic and platform."""
    _, classified = _run(spark, folder, "click_stream_all", None)
    return S.clicks(classified)


def click_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the click stream rejects, with the reason."""
    _, classified = _run(spark, folder, "click_stream_quarantine", None)
    return S.quarantine(classified)


def click_line_render(spark: SparkSession, folder: str) -> DataFrame:
    """Every click rendered as its printed line, in batch over all stored messages."""
    classified = S.classify(read_table(spark, folder, CLIENT_MESSAGES, "topic", "kafka_partition", "kafka_offset", "value"))
    return S.render(S.clicks(classified))


def click_counts_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct visitors per (platform, kind), kept as a running streaming aggregate."""
    root = fresh_dir(spark, "click_counts_by_kind")
    messages = _messages(spark, folder)
    updates = S.visitor_click_counts(S.clicks(S.classify(messages)))
    S.start_running_aggregate(updates, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    latest = S.latest_rows(spark, f"{root}/updates", ("platform", "kind", "visitor_id"), ("n_clicks",))
    return S.kind_counts(latest)


def approx_stream_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors per platform, kept as a running streaming aggregate."""
    root = fresh_dir(spark, "approx_stream_visitors")
    messages = _messages(spark, folder)
    updates = S.approx_visitors(S.clicks(S.classify(messages)))
    S.start_running_aggregate(updates, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return S.latest_rows(spark, f"{root}/updates", ("platform",), ("n_visitors_approx",))


def click_history(spark: SparkSession, folder: str) -> DataFrame:
    """All platforms' clicks loaded by a stream into one table by event day, each message once."""
    root = fresh_dir(spark, "click_history")
    history.start_click_history(_messages(spark, folder), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return history.read_click_history(spark, f"{root}/table")


def visitor_click_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every visitor's steps from page to page, in sessions cut at pauses of half an hour."""
    messages = read_table(spark, folder, CLIENT_MESSAGES, *S.SOURCE_COLUMNS, "value")
    return click_paths.visitor_click_paths(history.history_rows(messages))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Where visitors end up who follow the usual steps from page to page."""
    messages = read_table(spark, folder, CLIENT_MESSAGES, *S.SOURCE_COLUMNS, "value")
    return page_rank.page_importance(history.history_rows(messages))


def _until_closed(spark: SparkSession, folder: str, start: Callable[[DataFrame, str, str], StreamingQuery], label: str) -> str:
    """Runs a job over the stored messages, and once more after their end, so that nothing stays open."""
    root = fresh_dir(spark, label)
    clicks = visits.timed_clicks(_messages(spark, folder), visits.open_clock(spark, f"{root}/clock"))
    start(clicks, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    visits.close_clock(spark, f"{root}/clock")
    start(clicks, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return f"{root}/result"


def live_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit over all platforms, issued by the stream when it is over."""
    return spark.read.schema(visits.SESSION_SCHEMA).parquet(_until_closed(spark, folder, visits.start_sessions, "visitor-sessions"))


def platform_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors who carried on in another client, issued by the stream once no late click can change it."""
    return visits.read_switches(spark, _until_closed(spark, folder, visits.start_switches, "platform-switches"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message values delivered two or more times within a topic."""
    messages = read_table(spark, folder, CLIENT_MESSAGES, "topic", "kafka_ts", "value").where(F.col("value").isNotNull())
    grouped = messages.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")
    )
    return grouped.where(F.col("n_copies") >= 2)


def live_topic_tail(
    spark: SparkSession, folder: str, topic: str = "app_clicks", partitions: str = "0,1,2,3,4,5,6,7,8,9"
) -> DataFrame:
    """Click lines of an explicit partition list of one topic, through the text sink.

    Against a broker, :func:`clicktrail.streaming.clicks.read_topic` with the same
    partition list starts at the latest offsets when the checkpoint holds none;
    the stored table is replayed from its start.
    """
    wanted = [int(p) for p in partitions.split(",") if p.strip()]
    paths = _paths(spark, "live_topic_tail")
    messages = _messages(spark, folder).where(
        (F.col("topic") == topic) & F.col("kafka_partition").isin(wanted)
    )
    S.run_click_stream(spark, messages, paths, None)
    return spark.read.text(paths.lines).select(F.col("value").alias("line"))
