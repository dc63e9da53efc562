"""Visits from the live click stream: sessions, and switches from one client to another.

Clicks arrive late and out of order, so a result is issued once no click can change it any more:
when the watermark, which trails the latest event by ``delay``, has passed it. All state
older than that is forgotten.

A stream that ends keeps its last visits open. Closing it with :func:`close_clock` moves the
watermark past everything; the next run from the same checkpoint then issues the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.times import MS_PER_HOUR
from clicktrail.operators.joins import bucket
from clicktrail.streaming.clicks import LAYOUTS, classify, state_on_disk
from clicktrail.streaming.history import event_millis

# A click counts if its own time is this near to the broker's.
CLOCK_SKEW_MS = 6 * MS_PER_HOUR
PAUSE_MS = 1_800_000
# Twice the clock skew, and a day by which the partitions of a topic may be read apart.
DELAY = "36 hours"
END_OF_TIME = "9999-01-01 00:00:00"

CLICK = ("topic", "digest", "platform", "visitor_id", "event_ms", "event_ts", "cur_url", "to_url")
SESSION_SCHEMA = (
    "visitor_id string, session_start_ms bigint, session_end_ms bigint, n_clicks bigint, n_platforms bigint, entry_url string, exit_url string"
)
SWITCH_SCHEMA = "visitor_id string, from_platform string, to_platform string, left_ms bigint, arrived_ms bigint, left_url string, entered_url string"


def open_clock(spark: SparkSession, clock: str) -> DataFrame:
    """The stream of times that :func:`close_clock` adds to the folder ``clock``."""
    _tick(spark, "1970-01-01 00:00:00").write.mode("append").parquet(clock)
    return spark.readStream.schema("event_ts timestamp").parquet(clock)


def close_clock(spark: SparkSession, clock: str) -> None:
    """Ends the stream: its next run issues what is still open. Later clicks come too late."""
    _tick(spark, END_OF_TIME).write.mode("append").parquet(clock)


def _tick(spark: SparkSession, time: str) -> DataFrame:
    return spark.range(1).select(F.lit(time).cast("timestamp").alias("event_ts"))


def timed_clicks(messages: DataFrame, clock: DataFrame, delay: str = DELAY) -> DataFrame:
    """Clicks of known visitors with a believable time, under a watermark that ``clock`` moves too."""
    digested = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    clicks = classify(digested, keep=("digest", "kafka_ts")).where("outcome = 'click' and visitor_id != ''")
    clicks = clicks.withColumn("event_ms", event_millis("platform", "event_time")).where("event_ms != 0")
    clicks = clicks.where(F.abs(F.col("event_ms") - F.unix_millis("kafka_ts")) <= CLOCK_SKEW_MS)
    clicks = clicks.withColumn("event_ts", F.timestamp_millis("event_ms"))
    both = clicks.select(*CLICK).unionByName(clock, allowMissingColumns=True).withWatermark("event_ts", delay)
    # A condition on the event time stays above the watermark, so the clock's times still move it.
    return both.where(F.col("event_ts").between(F.lit("1970-01-01 00:00:00.001").cast("timestamp"), F.lit("9998-01-01").cast("timestamp")))


def visitor_sessions(clicks: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row for each session: clicks of a visitor, each at most ``pause_ms`` after the one before.

    Redelivered messages count once. A session's state is one row, however many clicks it has.
    """
    platforms = {name: F.lit(1 << number) for number, name in enumerate(LAYOUTS)}
    platform = F.coalesce(*(F.when(F.col("platform") == name, bit) for name, bit in platforms.items()))
    once = clicks.dropDuplicates(["topic", "digest", "event_ts"])
    sessions = once.groupBy("visitor_id", F.session_window("event_ts", f"{pause_ms} milliseconds")).agg(
        F.min(F.struct("event_ms", "cur_url")).alias("entry"),
        F.max(F.struct("event_ms", "to_url")).alias("exit"),
        F.count(F.lit(1)).alias("n_clicks"),
        F.bit_or(platform).alias("platforms"),
    )
    return sessions.select(
        "visitor_id", F.col("entry.event_ms").alias("session_start_ms"), F.col("exit.event_ms").alias("session_end_ms"), "n_clicks",
        F.bit_count("platforms").cast("bigint").alias("n_platforms"), F.col("entry.cur_url").alias("entry_url"), F.col("exit.to_url").alias("exit_url"),
    )


MERGE_LOCALLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextmanager
def _merging_locally(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block merge sessions before the shuffle too, which spares a busy visitor's task."""
    before = spark.conf.get(MERGE_LOCALLY)
    spark.conf.set(MERGE_LOCALLY, "true")
    try:
        yield
    finally:
        spark.conf.set(MERGE_LOCALLY, before)


def start_sessions(clicks: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends every session to ``output`` once, when it is over. Reruns resume from ``checkpoint``."""
    writer = visitor_sessions(clicks).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output).option("checkpointLocation", checkpoint)
    with state_on_disk(clicks.sparkSession), _merging_locally(clicks.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------------------
# Switches between clients


def settled_moments(clicks: DataFrame) -> DataFrame:
    """The clicks of a visitor on one platform at one time as a row, issued when its minute is over.

    Copies of a message change nothing. Every moment is a key of its own, so a busy visitor's
    clicks spread over all tasks.
    """
    moments = clicks.groupBy(F.window("event_ts", "1 minute"), "visitor_id", "event_ms", "platform")
    return moments.agg(F.min("cur_url").alias("entered_url"), F.max("to_url").alias("left_url")).drop("window")


def switches(moments: DataFrame, earlier: DataFrame, limit_ms: int = PAUSE_MS) -> DataFrame:
    """Neighbouring moments of a visitor on different platforms, at most ``limit_ms`` apart.

    ``earlier`` holds the last moment of visitors before all ``moments``. The time line is cut into
    pieces that also see the piece before, where the neighbour must be.
    """
    own = bucket(F.col("event_ms"), limit_ms)
    both = moments.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    both = both.withColumn("own", own).withColumn("piece", F.explode(F.array(own, own + 1)))
    in_order = Window.partitionBy("visitor_id", "piece").orderBy("event_ms", "platform")
    both = both.withColumn("before", F.lag(F.struct("platform", "event_ms", "left_url")).over(in_order))
    found = both.where((F.col("own") == F.col("piece")) & F.col("new") & (F.col("before.platform") != F.col("platform")))
    return found.where(F.col("event_ms") - F.col("before.event_ms") <= limit_ms).select(
        "visitor_id", F.col("before.platform").alias("from_platform"), F.col("platform").alias("to_platform"),
        F.col("before.event_ms").alias("left_ms"), F.col("event_ms").alias("arrived_ms"), F.col("before.left_url").alias("left_url"), "entered_url",
    )


MOMENT_SCHEMA = "visitor_id string, event_ms bigint, platform string, entered_url string, left_url string"


def _issue_switches(output: str) -> Callable[[DataFrame, int], None]:
    """Writes the switches that end in a batch, and each visitor's last moment for the next one.

    Moments come in the order of their minutes: none is older than those of an earlier batch.
    A batch repeated after a failure appends the same rows again, and readers drop the copies.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        moments = batch.select("visitor_id", "event_ms", "platform", "entered_url", "left_url").persist()
        earlier = spark.createDataFrame([], MOMENT_SCHEMA)
        if batch_id:
            earlier = spark.read.schema(MOMENT_SCHEMA).parquet(f"{output}/last/{batch_id - 1}").distinct()
        switches(moments, earlier).write.mode("append").parquet(f"{output}/switches")
        place: Column = F.struct("event_ms", "platform", "entered_url", "left_url")
        last = moments.unionByName(earlier).groupBy("visitor_id").agg(F.max(place).alias("m")).select("visitor_id", "m.*")
        # What is too old for the latest moment is too old for all later ones.
        latest = last.select(F.max("event_ms")).scalar()
        last.where(F.col("event_ms") >= latest - PAUSE_MS).write.mode("append").parquet(f"{output}/last/{batch_id}")
        moments.unpersist()

    return write


def start_switches(clicks: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Writes every switch once no late click can change it. Reruns resume from ``checkpoint``."""
    writer = settled_moments(clicks).writeStream.outputMode("append").foreachBatch(_issue_switches(output)).option("checkpointLocation", checkpoint)
    with state_on_disk(clicks.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_switches(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(SWITCH_SCHEMA).parquet(f"{output}/switches").distinct()
