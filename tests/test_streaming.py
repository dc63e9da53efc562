"""The click stream: layouts, stream-equals-batch, restarts, quarantine and running counts.

Messages built here are made up for the test.
"""

from __future__ import annotations

import os
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicktrail.jobs import clicks as jobs
from clicktrail.sources.tables import read_table
from clicktrail.streaming import clicks as S
from conftest import data_dir

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def message(width):
    return "\t".join(f"f{i}" for i in range(width))


def test_layouts_and_widths(spark):
    rows = [
        ("web_clicks", 0, 1, None, message(17)),
        ("web_clicks", 0, 2, None, message(16)),
        ("mini_clicks", 0, 1, None, message(8)),
        ("mini_clicks", 0, 2, None, message(7)),
        ("app_clicks", 0, 1, None, message(18)),
        ("app_clicks", 0, 2, None, message(17)),
        ("app_clicks", 0, 3, None, None),
        ("other_topic", 0, 1, None, message(30)),
    ]
    classified = S.classify(spark.createDataFrame(rows, SCHEMA))
    lines = {(r.topic, r.kafka_offset): r.line for r in S.render(S.clicks(classified)).collect()}
    assert lines == {
        ("web_clicks", 1): "f16|f7|f9|to: f5|cur: f3|refer: f4",
        ("mini_clicks", 1): "f7|f3|f1|to: f6|cur: f4|refer: f5",
        ("app_clicks", 1): "f17|f4|f5|f1|to: f12|cur: f9|refer: f14",
    }
    rejected = {(r.topic, r.kafka_offset): (r.reason, r.n_fields) for r in S.quarantine(classified).collect()}
    assert rejected == {
        ("web_clicks", 2): ("short", 16),
        ("mini_clicks", 2): ("short", 7),
        ("app_clicks", 2): ("short", 17),
        ("app_clicks", 3): ("null", None),
    }


def test_unknown_platform_selects_app():
    assert S.platform_of("nonsense") == "app"
    assert S.platform_of("miniapp") == "miniapp"


def test_source_options():
    opts = S.source_options("broker:9092", group_prefix="clicks")
    assert opts["startingOffsets"] == "latest"
    assert opts.get("failOnDataLoss", "true") == "true"
    assert opts["maxOffsetsPerTrigger"] == "10000"
    assert opts["kafka.fetch.max.bytes"] == str(1 << 30)
    assert opts["kafka.session.timeout.ms"] == "5000"
    assert not any(k in opts for k in ("enable.auto.commit", "auto.offset.reset", "kafka.key.deserializer"))
    assert S.assign_option("app_clicks", "0, 2,5") == '{"app_clicks": [0, 2, 5]}'


def _keys(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch(spark):
    folder = data_dir("odd")
    streamed = jobs.click_stream_all_platforms(spark, folder)
    batch = S.clicks(S.classify(read_table(spark, folder, "client_messages")))
    assert _keys(streamed) == _keys(batch)


def test_restart_resumes_without_loss_or_repeat(spark, scratch):
    messages = read_table(spark, data_dir("sf0.001"), "client_messages")
    feed = os.path.join(scratch, "feed")
    paths = S.ClickPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    slot = F.pmod(F.xxhash64("topic", "kafka_partition", "kafka_offset"), F.lit(3))
    for i in range(3):
        messages.where(slot == i).repartition(2).write.parquet(f"{feed}/slice-{i}")
        stream = S.read_message_table(spark, f"{feed}/*", files_per_batch=1)
        q = S.start_click_stream(stream, paths, None, {"processingTime": "0 seconds"})
        deadline = time.time() + 120
        while q.isActive and not q.recentProgress and time.time() < deadline:
            time.sleep(0.2)
        q.stop()
    S.run_click_stream(spark, S.read_message_table(spark, f"{feed}/*"), paths, None)
    got = S.clicks(S.read_classified(spark, paths))
    want = S.clicks(S.classify(messages))
    assert _keys(got) == _keys(want)
    lines = Counter(r[0] for r in spark.read.text(paths.lines).collect())
    assert lines == Counter(r.line for r in S.render(want).collect())


def test_running_counts_match_batch(spark):
    folder = data_dir("odd")
    got = {(r.platform, r.kind): (r.n_clicks, r.n_visitors) for r in jobs.click_counts_by_kind(spark, folder).collect()}
    batch = S.clicks(S.classify(read_table(spark, folder, "client_messages")))
    want = {
        (r.platform, r.kind): (r.n, r.v)
        for r in batch.groupBy("platform", "kind").agg(F.count("*").alias("n"), F.count_distinct("visitor_id").alias("v")).collect()
    }
    assert got == want


def test_approx_visitors_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r.platform: r.n_visitors_approx for r in jobs.approx_stream_visitors(spark, folder).collect()}
    batch = S.clicks(S.classify(read_table(spark, folder, "client_messages"))).where(F.col("visitor_id") != "")
    exact = {r.platform: r.n for r in batch.groupBy("platform").agg(F.count_distinct("visitor_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_live_topic_tail_lines(spark):
    folder = data_dir("sf0.001")
    got = Counter(r.line for r in jobs.live_topic_tail(spark, folder, "web_clicks", "0,1,2").collect())
    batch = S.clicks(S.classify(read_table(spark, folder, "client_messages"))).where(
        (F.col("topic") == "web_clicks") & F.col("kafka_partition").isin(0, 1, 2)
    )
    assert got == Counter(r.line for r in S.render(batch).collect())


def test_console_sink_prints_lines(spark, capfd):
    stream = S.read_message_table(spark, f"{data_dir('sf0.001')}/client_messages.parquet")
    q = S.start_console(stream, "pc", trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/client_messages.parquet").where("topic = 'web_clicks'")
    expected = Counter(r.line for r in S.render(S.clicks(S.classify(stored))).collect())
    printed = Counter(capfd.readouterr().out.splitlines())
    assert expected and not expected - printed


def test_running_aggregates_of_no_messages(spark, scratch):
    from clicktrail.jobs import clicks

    folder = f"{scratch}/tables"
    spark.read.parquet(f"{data_dir('sf0.001')}/client_messages.parquet").limit(0).write.parquet(f"{folder}/client_messages.parquet")
    assert clicks.click_counts_by_kind(spark, folder).collect() == []
    assert clicks.approx_stream_visitors(spark, folder).collect() == []


def test_continuous_run_renders_while_normalising(spark, scratch):
    import threading

    folder = data_dir("sf0.001")
    paths = S.ClickPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    stream = S.read_message_table(spark, f"{folder}/client_messages.parquet")
    runner = threading.Thread(
        target=S.run_click_stream, args=(spark, stream, paths, None, {"processingTime": "1 second"}), daemon=True
    )
    runner.start()
    deadline = time.time() + 120
    want = S.render(S.clicks(S.classify(read_table(spark, folder, "client_messages")))).count()
    got = 0
    while time.time() < deadline:
        if os.path.exists(os.path.join(paths.lines, "_spark_metadata")):
            got = spark.read.text(paths.lines).count()
            if got == want:
                break
        time.sleep(1)
    for q in spark.streams.active:
        q.stop()
    runner.join(60)
    assert got == want


def test_compacted_running_counts_match_batch(spark, scratch):
    folder = data_dir("sf0.001")
    feed = os.path.join(scratch, "feed")
    updates, ck = os.path.join(scratch, "updates"), os.path.join(scratch, "ck")
    messages = read_table(spark, folder, "client_messages")
    slot = F.pmod(F.xxhash64("topic", "kafka_partition", "kafka_offset"), F.lit(2))
    keys, values = ("platform", "kind", "visitor_id"), ("n_clicks",)
    snapshot = None
    for i in range(2):
        messages.where(slot == i).write.parquet(f"{feed}/slice-{i}")
        stream = S.read_message_table(spark, f"{feed}/*")
        S.start_running_aggregate(S.visitor_click_counts(S.clicks(S.classify(stream))), updates, ck).awaitTermination()
        if i == 0:
            snapshot = S.compact_running_aggregate(spark, updates, keys, values, os.path.join(scratch, "snap0"))
    got = {(r.platform, r.kind): (r.n_clicks, r.n_visitors) for r in S.kind_counts(S.latest_rows(spark, updates, keys, values, snapshot)).collect()}
    batch = S.clicks(S.classify(messages))
    want = {
        (r.platform, r.kind): (r.n, r.v)
        for r in batch.groupBy("platform", "kind").agg(F.count("*").alias("n"), F.count_distinct("visitor_id").alias("v")).collect()
    }
    assert got == want


def test_broker_records_map_to_message_columns(spark):
    # Records shaped like the broker source's rows; the values are made up for the test.
    import datetime as dt

    rows = [
        (None, message(17).encode(), "web_clicks", 3, 42, dt.datetime(2026, 5, 11, 1, 2, 3), 0),
        (None, None, "web_clicks", 3, 43, dt.datetime(2026, 5, 11, 1, 2, 4), 0),
    ]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    messages = S.from_broker_columns(raw)
    assert messages.columns == ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]
    classified = S.classify(messages)
    assert [r.line for r in S.render(S.clicks(classified)).collect()] == ["f16|f7|f9|to: f5|cur: f3|refer: f4"]
    assert [(r.kafka_offset, r.reason) for r in S.quarantine(classified).collect()] == [(43, "null")]


@pytest.mark.parametrize(
    "job",
    [jobs.live_visitor_sessions, jobs.platform_switches, jobs.click_history, jobs.click_counts_by_kind, jobs.approx_stream_visitors],
)
def test_small_files_share_a_batch(spark, scratch, monkeypatch, job):
    read_table(spark, data_dir("sf0.001"), "client_messages").repartition(12).write.parquet(f"{scratch}/client_messages.parquet")
    monkeypatch.setattr(jobs, "fresh_dir", lambda _, label: f"{scratch}/{label}")
    assert job(spark, scratch).count() > 0
    batches = [p for p in Path(scratch).glob("**/commits/*") if p.name.isdigit()]
    assert 1 <= len(batches) <= 4
