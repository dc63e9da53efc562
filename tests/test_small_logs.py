"""Log reports on a few made-up lines: window ends, repeats, bad times, empty visitors and ties."""

from __future__ import annotations

import tempfile

import pytest

from clicktrail.jobs import diff, journey, quality
from clicktrail.jobs.app_events import hot_visitors

T = "2024-01-01 10:0"


def line(width: int, **fields: str) -> str:
    values = [""] * width
    for name, value in fields.items():
        values[int(name[1:])] = value
    return "\t".join(values)


def bounce(time: str, visitor: str = "v", query: str = "q", flag: str = "1", guard: str = "g") -> str:
    return line(10, f0=guard, f1=visitor, f2=query, f6=time, f9=flag)


def event(time: str, visitor: str = "v", code: str = "c", page: str = "1038") -> str:
    return line(59, f28=time, f31=page, f32=code, f46=visitor, f58="end")


BOUNCES = [
    bounce(f"{T}5:00"), bounce(f"{T}5:00"), bounce("never"), bounce(f"{T}5:00", ""), bounce(f"{T}5:00", "w"),
    bounce(f"{T}5:00", flag="0"), bounce(f"{T}5:00", guard=""), bounce(f"{T}5:00", query="other"), "short\tline",
]
EVENTS = [
    # Just outside and exactly on both ends of the window, the last one twice.
    event(f"{T}3:59"), event(f"{T}4:00", code="d"), event(f"{T}7:00"), event(f"{T}7:00"), event(f"{T}7:01"),
    # Two names at one time, the second written differently; then what never counts.
    event(f"{T}5:30", code="d"), event(f"{T}5:30"), event("unreadable"), event(f"{T}5:00", ""),
    event(f"{T}5:00", code="unnamed"), event(f"{T}5:00", page="1020"), line(59, f46="v"),
]
NAMES = [("f", 1, "c\told"), ("f", 2, "c\tclick"), ("f", 3, "d\tdrag"), ("f", 4, "c\ttoo\tmany")]


def ad(visitor: str) -> str:
    return line(18, f0="t", f1="ip", f3=visitor, f4="ad", f16="r")


@pytest.fixture(scope="module")
def logs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "bounce_lines": ([(x,) for x in BOUNCES], "line string"),
        "app_lines": ([(x,) for x in EVENTS], "line string"),
        "event_names": (NAMES, "file string, line_no int, line string"),
        "watch_terms": ([("q",), ("q",), ("unseen",)], "term string"),
        "ad_log_old": ([(ad("a"),), (ad("a"),), (ad("b"),), ("\t" * 16,)], "line string"),
        "ad_log_new": ([(ad("a"),), (ad("b"),), (ad("c"),)], "line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def check(found, *expected: tuple) -> None:
    assert rows(found) == sorted(expected, key=repr)


def test_events_around_each_bounce(spark, logs):
    at = f"{T}5:00"
    check(
        journey.bounce_window_counts(spark, logs),
        ("q", "v", at, 2, 1, 4), ("q", "v", "never", 1, 0, 1), ("q", "", at, 1, 0, 0), ("q", "w", at, 1, 0, 0),
    )
    check(
        journey.first_event_after_bounce(spark, logs),
        ("q", "v", at, f"{T}5:30", "click", 30_000, 4), ("q", "v", "never", "unreadable", "click", 0, 1),
        ("q", "", at, None, None, None, 0), ("q", "w", at, None, None, None, 0),
    )
    check(
        journey.last_event_before_bounce(spark, logs),
        ("q", "v", at, f"{T}4:00", "drag", 60_000, 1), ("q", "v", "never", "unreadable", "click", 0, 1),
        ("q", "", at, None, None, None, 0), ("q", "w", at, None, None, None, 0),
    )


def test_queries_and_what_followed(spark, logs):
    [(query, bounces, followed, share)] = rows(journey.bounce_followup_share(spark, logs))
    assert (query, bounces, followed) == ("q", 5, 3) and share == pytest.approx(0.6)
    # Two equal bounces meet five events each, the unreadable bounce one.
    check(journey.context_event_mix(spark, logs), ("q", "click", 7, 1), ("q", "drag", 4, 1))
    check(journey.watchlist_coverage(spark, logs), ("q", 6, 5, 3), ("unseen", 0, 0, 0))


def test_visitors_and_hours(spark, logs):
    n = len(EVENTS)
    check(hot_visitors(spark, logs), (1, "v", n - 2, (n - 2) / (n - 1)))
    check(journey.top_bouncing_visitors(spark, logs), (1, "v", 4, 4 / 6), (2, "w", 1, 1 / 6))
    found = [r[:3] for r in rows(journey.bounce_rate_by_hour(spark, logs))]
    assert found == [("1970-01-01 00:00:00", 1, 1), ("2024-01-01 10:00:00", 6, 5)]


def test_rejects_and_checks(spark, logs):
    check(
        quality.rejected_lines(spark, logs),
        ("bounce_lines", "short\tline", 2), ("app_lines", line(59, f46="v"), 47), ("ad_log_old", "\t" * 16, 17),
        ("event_names", "c\ttoo\tmany", 3),
    )
    found = {r[:2]: r[2] for r in rows(quality.input_quality_summary(spark, logs))}
    assert found == {
        ("bounce_lines", "lines"): 9, ("bounce_lines", "short"): 1, ("bounce_lines", "empty_guard"): 1,
        ("bounce_lines", "empty_visitor"): 1, ("bounce_lines", "bad_time"): 1, ("bounce_lines", "odd_flag"): 0,
        ("app_lines", "lines"): 12, ("app_lines", "short"): 1, ("app_lines", "empty_visitor"): 1,
        ("app_lines", "bad_time"): 1, ("app_lines", "unknown_code"): 1,
        ("ad_log_old", "lines"): 4, ("ad_log_old", "short"): 1, ("ad_log_new", "lines"): 3, ("ad_log_new", "short"): 0,
    }


def test_copies_that_differ_in_number(spark, logs):
    check(diff.snapshot_count_mismatch(spark, logs), ("t", "ip", "a", "ad", "r", 2, 1), ("t", "ip", "c", "ad", "r", 0, 1))
