"""Click-stream normalisation on Structured Streaming.

Three client platforms publish click messages to their own topics as
tab-separated text: the app (``app_clicks``), the web site (``web_clicks``,
platform "pc") and the mini-program (``mini_clicks``). The job splits each
message, keeps those wide enough for their platform's layout and projects the
navigation fields. It is stateless and does not interpret event times: a late
message passes like any other.

Sinks and delivery. The normaliser writes every message once to a Parquet
file sink, partitioned by ``outcome``: accepted clicks, and rejected messages
with the reason (quarantine). A second stream chained on that sink renders the
clicks as text lines. Both use Spark's file sink, whose commit log makes the
output exactly-once across restarts: offsets and sink progress live in the
checkpoints, a restart resumes after the last committed batch and nothing is
written twice or skipped.

Running aggregates (counts per kind, distinct visitors) are streaming
aggregations whose updated rows are appended per micro-batch, one folder per
batch id; readers keep the latest value per key, so a batch that is replayed
after a failure leaves the result unchanged. A compaction step writes the latest
values as a snapshot, after which readers only read newer batch folders.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.fields import field, split_fields
from clicktrail.functions.render import click_line
from clicktrail.sources.layouts import Layout


# Message layouts per platform (0-based fields of the tab-separated value).
APP_MESSAGE = Layout(
    "app",
    18,
    {"visitor_id": 17, "page_id": 4, "kind": 5, "event_time": 1, "to_url": 12, "cur_url": 9, "refer_url": 14},
)
PC_MESSAGE = Layout(
    "pc",
    17,
    {"visitor_id": 16, "kind": 7, "event_time": 9, "to_url": 5, "cur_url": 3, "refer_url": 4},
)
MINIAPP_MESSAGE = Layout(
    "miniapp",
    8,
    {"visitor_id": 7, "kind": 3, "event_time": 1, "to_url": 6, "cur_url": 4, "refer_url": 5},
)

LAYOUTS = {"app": APP_MESSAGE, "pc": PC_MESSAGE, "miniapp": MINIAPP_MESSAGE}

# Topic of each platform's click messages.
TOPICS = {"app": "app_clicks", "pc": "web_clicks", "miniapp": "mini_clicks"}

CLICK_FIELDS = ("visitor_id", "page_id", "kind", "event_time", "to_url", "cur_url", "refer_url")
MESSAGE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
SOURCE_COLUMNS = ("topic", "kafka_partition", "kafka_offset")


def platform_of(name: str | None) -> str:
    """The platform a profile name selects; any unknown name selects the app layout."""
    return name if name in LAYOUTS else "app"


def platform_for_topic(topic: Column) -> Column:
    """Platform of a topic column; NULL for topics of no platform."""
    expr = None
    for platform, t in TOPICS.items():
        expr = F.when(topic == t, F.lit(platform)) if expr is None else expr.when(topic == t, F.lit(platform))
    return expr


def _min_width(platform: Column) -> Column:
    expr = None
    for name, layout in LAYOUTS.items():
        expr = F.when(platform == name, F.lit(layout.min_width)) if expr is None else expr.when(platform == name, F.lit(layout.min_width))
    return expr


def _field_of(fields: Column, platform: Column, name: str) -> Column:
    """Field ``name`` by the platform's layout; NULL where the layout lacks it."""
    expr = None
    for p, layout in LAYOUTS.items():
        if name in layout.fields:
            value = field(fields, layout.fields[name])
            expr = F.when(platform == p, value) if expr is None else expr.when(platform == p, value)
    return expr if expr is not None else F.lit(None).cast("string")


def classify(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message of a known topic with its platform, outcome and fields.

    ``outcome`` is 'click' for an accepted message and 'rejected' otherwise;
    rejected messages carry ``reason`` ('null' or 'short') and ``n_fields``.
    ``keep`` carries other message columns through.
    Works on a batch or a streaming DataFrame.
    """
    platform = platform_for_topic(F.col("topic"))
    # The message is split once; the array comes out of a generator so that
    # predicates on the outcome are evaluated above it and never split again.
    with_parts = messages.select(
        *SOURCE_COLUMNS,
        *keep,
        platform.alias("platform"),
        F.inline(F.array(F.struct(split_fields(F.col("value")).alias("_f")))),
    ).where(F.col("platform").isNotNull())
    n_fields = F.size("_f")
    accepted = F.col("_f").isNotNull() & (n_fields >= _min_width(F.col("platform")))
    reason = F.when(F.col("_f").isNull(), F.lit("null")).when(~accepted, F.lit("short"))
    return with_parts.select(
        *SOURCE_COLUMNS,
        *keep,
        "platform",
        F.when(accepted, F.lit("click")).otherwise(F.lit("rejected")).alias("outcome"),
        *(F.when(accepted, _field_of(F.col("_f"), F.col("platform"), n)).alias(n) for n in CLICK_FIELDS),
        reason.alias("reason"),
        F.when(F.col("_f").isNotNull() & ~accepted, n_fields).cast("int").alias("n_fields"),
    )


def clicks(classified: DataFrame) -> DataFrame:
    """Accepted clicks of all platforms, tagged by topic and platform."""
    return classified.where(F.col("outcome") == "click").select(
        "topic", "platform", "kafka_partition", "kafka_offset", *CLICK_FIELDS
    )


def platform_clicks(classified: DataFrame, platform: str) -> DataFrame:
    """Accepted clicks of one platform, in that platform's columns."""
    layout = LAYOUTS[platform]
    cols = [c for c in CLICK_FIELDS if c in layout.fields]
    return classified.where((F.col("outcome") == "click") & (F.col("platform") == platform)).select(
        "kafka_partition", "kafka_offset", *cols
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected messages with the reason."""
    return classified.where(F.col("outcome") == "rejected").select(*SOURCE_COLUMNS, "reason", "n_fields")


def render(click_rows: DataFrame) -> DataFrame:
    """Clicks as printed lines, keyed by their message position."""
    line = click_line("visitor_id", "kind", "event_time", "to_url", "cur_url", "refer_url", page_id="page_id")
    return click_rows.select("topic", "kafka_partition", "kafka_offset", line.alias("line"))


# ---------------------------------------------------------------------------
# Sources


def source_options(
    brokers: str,
    group_prefix: str | None = None,
    max_records: int = 10_000,
    max_bytes: int = 1 << 30,
    session_timeout_ms: int = 5_000,
    starting_offsets: str = "latest",
) -> dict[str, str]:
    """Kafka source options: latest offsets when no position is stored, a record cap
    per micro-batch, a fetch size cap and the consumer session timeout.

    Offsets are kept in the query checkpoint, so no auto-commit, offset-reset or
    deserializer option is passed (the Spark Kafka source rejects them). Lost offsets
    stop the query with an error: skipping them would lose messages unnoticed.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_records),
        "kafka.fetch.max.bytes": str(max_bytes),
        "kafka.max.partition.fetch.bytes": str(max_bytes),
        "kafka.session.timeout.ms": str(session_timeout_ms),
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    return opts


def assign_option(topic: str, partitions: str | list[int]) -> str:
    """The ``assign`` option for an explicit partition list ("0,1,2" or [0, 1, 2])."""
    if isinstance(partitions, str):
        ids = [int(p) for p in partitions.split(",") if p.strip()]
    else:
        ids = [int(p) for p in partitions]
    return json.dumps({topic: ids})


def read_topic(spark: SparkSession, brokers: str, topic: str, partitions: str | list[int] | None = None, **options) -> DataFrame:
    """Messages of a broker topic as a stream with the message-table columns.

    Reads an explicit partition list when given, else subscribes to the topic.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = spark.readStream.format("kafka").options(**source_options(brokers, **options))
    if partitions is not None:
        reader = reader.option("assign", assign_option(topic, partitions))
    else:
        reader = reader.option("subscribe", topic)
    return from_broker_columns(reader.load())


def from_broker_columns(df: DataFrame) -> DataFrame:
    """Broker records renamed to the message-table columns, value decoded as text."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def _stream_path(path: str) -> str:
    """A streaming file source needs a folder or a glob; a single file becomes a glob of itself."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_message_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stored message table (file, folder or glob of Parquet) replayed as a stream.

    A batch is capped by its files or by their size, not both. Every batch opens and commits all
    state, so a cap by size suits tables of many small files.
    """
    schema = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(_stream_path(path))


# ---------------------------------------------------------------------------
# The job


@dataclass(frozen=True)
class ClickPaths:
    """Where one click-stream job keeps its outputs and checkpoints."""

    root: str
    checkpoints: str

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def start_click_stream(
    messages: DataFrame,
    paths: ClickPaths,
    platform: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Starts the normaliser: messages -> accepted clicks and quarantine, as Parquet.

    ``platform`` restricts the job to one platform's topic (an unknown name
    selects the app); None takes all three. ``trigger`` defaults to processing
    whatever is available, batch by batch, and stopping.
    """
    source = messages
    if platform is not None:
        source = source.where(F.col("topic") == TOPICS[platform_of(platform)])
    out = classify(source)
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", paths.messages)
        .option("checkpointLocation", paths.checkpoint("normalize"))
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_line_render(spark: SparkSession, paths: ClickPaths, trigger: dict | None = None) -> StreamingQuery:
    """Starts the renderer: committed clicks -> text lines, chained on the click sink."""
    clicks_stream = (
        spark.readStream.schema(classified_schema()).parquet(paths.messages).where(F.col("outcome") == "click")
    )
    lines = render(clicks_stream).select("line")
    writer = (
        lines.writeStream.format("text")
        .option("path", paths.lines)
        .option("checkpointLocation", paths.checkpoint("render"))
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _print_lines(batch: DataFrame, batch_id: int) -> None:
    """Prints every line of a batch; the driver holds one partition at a time."""
    for row in batch.toLocalIterator():
        print(row.line, flush=True)


def start_console(
    messages: DataFrame, platform: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Prints each accepted click as its rendered line, untruncated, batch by batch.

    For watching a topic by eye; production jobs use :func:`start_click_stream`.
    """
    source = messages
    if platform is not None:
        source = source.where(F.col("topic") == TOPICS[platform_of(platform)])
    lines = render(clicks(classify(source))).select("line")
    return (
        lines.writeStream.foreachBatch(_print_lines)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "0 seconds"}))
        .start()
    )


def classified_schema() -> str:
    return (
        "topic string, kafka_partition int, kafka_offset bigint, platform string, "
        + ", ".join(f"{c} string" for c in CLICK_FIELDS)
        + ", reason string, n_fields int, outcome string"
    )


def run_click_stream(
    spark: SparkSession,
    messages: DataFrame,
    paths: ClickPaths,
    platform: str | None = None,
    trigger: dict | None = None,
) -> None:
    """Normalises and renders messages.

    With the default trigger both stages consume what is available and stop, one
    after the other, so the renderer sees every click committed by this run. With
    a continuous trigger both queries run side by side until they are stopped.
    """
    runs_to_end = trigger is None or "availableNow" in trigger or "once" in trigger
    q = start_click_stream(messages, paths, platform, trigger)
    if runs_to_end:
        q.awaitTermination()
        start_line_render(spark, paths, trigger).awaitTermination()
        return
    r = start_line_render(spark, paths, trigger)
    q.awaitTermination()
    r.awaitTermination()


def read_classified(spark: SparkSession, paths: ClickPaths) -> DataFrame:
    """Committed output of the normaliser (every message once)."""
    return spark.read.schema(classified_schema()).parquet(paths.messages)


# ---------------------------------------------------------------------------
# Running aggregates


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state in a disk-backed store, not on the heap.

    A stream resumed from a checkpoint keeps the store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch: readers prune batches older than a snapshot.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(path)

    return write


def start_running_aggregate(
    updates: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Appends each micro-batch's updated aggregate rows, tagged with the batch id."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_append_batch(output))
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(updates.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_updates(spark: SparkSession, output: str, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Update rows of text keys and whole-number values; none if no batch wrote any."""
    columns = [*(f"{k} string" for k in keys), *(f"{v} bigint" for v in values), "batch_id bigint"]
    return spark.read.schema(", ".join(columns)).parquet(output)


def latest_rows(
    spark: SparkSession, output: str, keys: tuple[str, ...], values: tuple[str, ...], snapshot: str | None = None
) -> DataFrame:
    """Per key, the values from the newest batch that updated it.

    With a ``snapshot`` written by :func:`compact_running_aggregate`, only the
    batches after the one it covers are read (pruned by their folders) and
    combined with it, so readers never rescan the whole update history.
    """
    updates = _read_updates(spark, output, keys, values)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.select(F.coalesce(F.max("batch_id"), F.lit(-1))).scalar()
        updates = base.unionByName(updates.where(F.col("batch_id") > covered).select(*base.columns))
    return updates.groupBy(*keys).agg(*(F.max_by(v, F.col("batch_id")).alias(v) for v in values))


def compact_running_aggregate(
    spark: SparkSession,
    output: str,
    keys: tuple[str, ...],
    values: tuple[str, ...],
    snapshot_out: str,
    previous: str | None = None,
) -> str:
    """Writes the latest value per key, with the last batch id it covers, as a new snapshot.

    Later reads pass the snapshot to :func:`latest_rows`. Nothing is deleted: the
    older update folders stay in place and are simply no longer read.
    """
    merged = _read_updates(spark, output, keys, values)
    if previous is not None:
        base = spark.read.parquet(previous)
        covered = base.select(F.coalesce(F.max("batch_id"), F.lit(-1))).scalar()
        merged = base.unionByName(merged.where(F.col("batch_id") > covered).select(*base.columns))
    latest = merged.groupBy(*keys).agg(*(F.max_by(v, F.col("batch_id")).alias(v) for v in values))
    last = merged.select(F.max("batch_id")).scalar()
    latest.select(*keys, *values, last.alias("batch_id")).write.mode("errorifexists").parquet(snapshot_out)
    return snapshot_out


def visitor_click_counts(click_rows: DataFrame) -> DataFrame:
    """Stateful count of clicks per (platform, kind, visitor_id); works on a stream."""
    return click_rows.groupBy("platform", "kind", "visitor_id").agg(F.count(F.lit(1)).alias("n_clicks"))


def kind_counts(per_visitor: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per (platform, kind) from per-visitor counts."""
    return per_visitor.groupBy("platform", "kind").agg(
        F.sum("n_clicks").cast("bigint").alias("n_clicks"), F.count(F.lit(1)).alias("n_visitors")
    )


def approx_visitors(click_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty visitors per platform (HyperLogLog++); works on a stream."""
    return click_rows.where(F.col("visitor_id") != "").groupBy("platform").agg(
        F.approx_count_distinct("visitor_id", rsd).alias("n_visitors_approx")
    )
