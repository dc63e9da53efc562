"""Click history: the clicks of all platforms in one table, divided by the day of the event.

Brokers deliver some messages again, at times days later. The stream remembers a digest of every
message it has taken, so each lands once, in its own day, whenever and however often it arrives.
That memory grows with the history; it lives in a disk-backed store spread over the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.times import MS_PER_DAY, MS_PER_HOUR, MS_PER_SECOND, day_text
from clicktrail.streaming.clicks import classify, state_on_disk

HISTORY_SCHEMA = (
    "platform string, visitor_id string, page_id string, kind string, event_ms bigint, "
    "to_url string, cur_url string, refer_url string, event_day string"
)
HISTORY_COLUMNS = ("platform", "visitor_id", "page_id", "kind", "event_ms", "event_day", "to_url", "cur_url", "refer_url")
WEB_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def event_millis(platform: str, text: str) -> Column:
    """UTC milliseconds of a click: 13 digits, or a written-out time on the web site; else 0."""
    c = F.col(text)

    def number(at: int, width: int) -> Column:
        return F.substring(c, at, width).try_cast("bigint")

    day = F.unix_date(F.substring(c, 1, 10).try_cast("date")).cast("bigint")
    written = day * MS_PER_DAY + number(12, 2) * MS_PER_HOUR + (number(15, 2) * 60 + number(18, 2)) * MS_PER_SECOND + number(21, 3)
    web = F.when(c.rlike(WEB_TIME) & (written >= 0), written)
    client = F.when(c.rlike(r"\A[0-9]{13}\z"), c.try_cast("bigint"))
    return F.coalesce(F.when(F.col(platform) == "pc", web).otherwise(client), F.lit(0).cast("bigint"))


def history_rows(messages: DataFrame) -> DataFrame:
    """Accepted clicks in the history's columns, each distinct message of a topic once."""
    digested = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    clicks = classify(digested, keep=("digest",)).where("outcome = 'click'").dropDuplicates(["topic", "digest"])
    timed = clicks.withColumn("event_ms", event_millis("platform", "event_time"))
    return timed.withColumn("event_day", day_text("event_ms")).select(*HISTORY_COLUMNS)


def start_click_history(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts loading a stream of messages into ``table``, a Parquet folder per event day.

    A run with the same ``checkpoint`` resumes after the last committed batch, and nothing is lost
    or doubled. By default it takes what is available, batch by batch, and stops.
    """
    writer = history_rows(messages).writeStream.format("parquet").partitionBy("event_day").outputMode("append")
    writer = writer.option("path", table).option("checkpointLocation", checkpoint)
    with state_on_disk(messages.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_click_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(table).select(*HISTORY_COLUMNS)
