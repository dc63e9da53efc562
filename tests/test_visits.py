"""Live visits: the order and the batches in which clicks arrive don't matter, and nothing is issued twice."""

from __future__ import annotations

import random

import pytest
from clicktrail.streaming import clicks as S
from clicktrail.streaming import visits

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
JOBS = {
    "live_visitor_sessions": (visits.start_sessions, lambda spark, path: spark.read.schema(visits.SESSION_SCHEMA).parquet(path)),
    "platform_switches": (visits.start_switches, visits.read_switches),
}
MINUTE = 60_000
START = 1_778_400_000_000


def run(spark, messages, scratch, name, delay=visits.DELAY):
    """Starts or resumes a job over the message folder until it has read everything."""
    clock = visits.open_clock(spark, f"{scratch}/clock")
    clicks = visits.timed_clicks(S.read_message_table(spark, messages, files_per_batch=1), clock, delay)
    JOBS[name][0](clicks, f"{scratch}/{name}", f"{scratch}/checkpoint").awaitTermination()
    return JOBS[name][1](spark, f"{scratch}/{name}")


def click(minutes, visitor, platform, page):
    """A made-up click that arrives at once."""
    ms = START + int(minutes * MINUTE)
    if platform == "app":
        fields = [""] * 22
        fields[1], fields[17], fields[9], fields[12] = str(ms), visitor, page, f"{page}/next"
    else:
        fields = [""] * 10
        fields[1], fields[7], fields[4], fields[6] = str(ms), visitor, page, f"{page}/next"
    return S.TOPICS[platform], 0, int(minutes * 100), ms, "\t".join(fields)


def add(spark, folder, number, clicks):
    rows = spark.createDataFrame(clicks, SCHEMA.replace("timestamp", "bigint"))
    rows.selectExpr("topic", "kafka_partition", "kafka_offset", "timestamp_millis(kafka_ts) AS kafka_ts", "value").coalesce(1).write.parquet(f"{folder}/{number}")


def test_sessions_are_issued_when_they_are_over(spark, scratch):
    add(spark, f"{scratch}/m", 0, [click(0, "v", "app", "a"), click(30, "v", "miniapp", "b"), click(60.001, "v", "app", "c"), click(600, "w", "app", "d")])
    first = run(spark, f"{scratch}/m/*", scratch, "live_visitor_sessions", "1 hour").collect()
    # The pause of exactly half an hour belongs to the session, the longer one doesn't. The last session is still open.
    assert sorted((r.session_start_ms - START, r.n_clicks, r.n_platforms, r.entry_url, r.exit_url) for r in first) == [
        (0, 2, 2, "a", "b/next"), (60 * MINUTE + 60, 1, 1, "c", "c/next"),
    ]
    add(spark, f"{scratch}/m", 1, [click(590, "w", "app", "e"), click(600, "w", "app", "d")])
    visits.close_clock(spark, f"{scratch}/clock")
    run(spark, f"{scratch}/m/*", scratch, "live_visitor_sessions", "1 hour")
    last = run(spark, f"{scratch}/m/*", scratch, "live_visitor_sessions", "1 hour").where("visitor_id = 'w'").collect()
    assert [(r.n_clicks, r.entry_url, r.exit_url) for r in last] == [(2, "e", "d/next")]


def test_switches_are_found_across_batches(spark, scratch):
    add(spark, f"{scratch}/m", 0, [click(0, "v", "app", "a"), click(500, "w", "app", "x")])
    assert run(spark, f"{scratch}/m/*", scratch, "platform_switches", "490 minutes").count() == 0
    # The first click was settled by then; the later one of the same visitor follows it.
    add(spark, f"{scratch}/m", 1, [click(20, "v", "miniapp", "b"), click(60, "v", "app", "c"), click(1_000, "w", "app", "y")])
    found = run(spark, f"{scratch}/m/*", scratch, "platform_switches", "490 minutes").collect()
    assert [(r.from_platform, r.to_platform, r.arrived_ms - r.left_ms, r.left_url, r.entered_url) for r in found] == [
        ("app", "miniapp", 20 * MINUTE, "a/next", "b")
    ]
