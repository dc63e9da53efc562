"""Spend, funnel, report audit, dwell, click paths and click history on small made-up lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clicktrail.jobs.app_events import spread_log
from clicktrail.plans.click_paths import visitor_click_paths
from clicktrail.plans.funnel import search_funnel
from clicktrail.plans.journey import dwell_by_query, guarded_bounce_lines
from clicktrail.plans.metrics import report_audit
from clicktrail.plans.spend import cost_by_slot, spend_by_search
from clicktrail.streaming.clicks import read_message_table
from clicktrail.streaming.history import read_click_history, start_click_history

MESSAGE = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def line(width: int, **fields: str) -> str:
    values = [""] * width
    for name, value in fields.items():
        values[int(name[1:])] = value
    return "\t".join(values)


def lines(spark, *texts: str):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def ad(time="2024-01-01 10:00:00", visitor="v", cost="1.5", slot="s", ad_id="a") -> str:
    return line(18, f0=time, f2=slot, f3=visitor, f4=ad_id, f17=cost)


def visit(time="2024-01-01 10:00:00", visitor="v", query="q", bounce="0", dwell="", guard="g", platform="app") -> str:
    return line(10, f0=guard, f1=visitor, f2=query, f5=platform, f6=time, f8=dwell, f9=bounce)


def test_costs_are_exact_and_bad_ones_reported(spark):
    old = lines(spark, ad(cost="0.1"), ad(cost="0.2"), ad(cost="1e3"), "too\tshort")
    new = lines(spark, ad(cost="-5"), ad(cost="1.23456"), ad(cost="", ad_id=""), ad(cost="7\n"))
    d = Decimal
    assert rows(cost_by_slot(old, new)) == {
        ("s", "a", 3, 3, d("0.3000"), d("-5.0000"), d("-5.3000"), 3),
        ("s", "", 0, 1, d(0), d(0), d(0), 1),
    }


def test_clicks_go_to_the_last_search_within_half_an_hour(spark):
    searches = lines(
        spark, visit("2024-01-01 09:59:59", query="early"), visit("2024-01-01 10:10:00", query="b"),
        visit("2024-01-01 10:10:00", query="a"), visit("bad", query="bad"), visit(visitor="", query="nobody"),
        visit("1969-12-31 23:59:00", query="old"), visit("2024-01-01 10:11:00", query="unguarded", guard=""),
    )
    clicks = lines(
        spark, ad("2024-01-01 10:09:59"), ad("2024-01-01 10:10:00"), ad("2024-01-01 10:40:00"), ad("2024-01-01 10:40:01"),
        ad("bad"), ad(visitor=""), ad(visitor="other"), ad("2024-01-01 10:10:00", cost="x"),
    )
    assert rows(spend_by_search(clicks, searches)) == {
        ("early", 1, Decimal("1.5")), ("a", 3, Decimal("3.0")), (None, 4, Decimal("6.0")),
    }


def app(time: str, code: str, word: str = "", visitor: str = "v") -> str:
    return line(59, f28=time, f32=code, f46=visitor, f57=word, f58="end")


def test_orders_count_only_after_a_cart(spark):
    names = spark.createDataFrame([("1", "add_cart"), ("2", "order_submit")], "event_code string, event_name string")
    log = [
        # The order comes before the cart; the second cart is too late.
        app("2024-01-01 10:00:00", "4002", "early order"), app("2024-01-01 10:05:00", "2"), app("2024-01-01 10:30:00", "1"),
        app("2024-01-01 10:30:01", "2"),
        app("2024-01-02 10:10:00", "4002", "bought", "w"), app("2024-01-02 10:10:00", "1", visitor="w"),
        app("2024-01-02 10:40:00", "2", visitor="w"), app("2024-01-02 10:09:59", "4002", "cart only", "w"),
        app("2024-01-02 10:50:00", "4002", "nothing", "w"), app("bad", "4002", "bad"), app("2024-01-02 10:00:00", "4002", "nobody", ""),
    ]
    assert rows(search_funnel(lines(spark, *log, *log), names)) == {
        ("early order", 1, 1, 1, 0, 1.0, 0.0), ("bought", 1, 1, 1, 1, 1.0, 1.0),
        ("cart only", 1, 1, 1, 0, 1.0, 0.0), ("nothing", 1, 1, 0, 0, 0.0, 0.0),
    }


def test_report_and_log_are_checked_in_both_directions(spark):
    report = spark.createDataFrame(
        [(1, "2024-01-01", "q", "app", 2, 1), (1, "2024-01-01", "q", "app", 2, 1), (2, "2024-01-01", "q", "APP", 5, 0),
         (3, "1970-01-01", "q", "app", 2, 0)],
        "stat_id long, stat_date string, query string, platform string, searches int, bounces int",
    )
    log = lines(spark, visit(), visit(bounce="1"), visit("bad"), visit(query="new"), visit(guard=""))
    assert rows(report_audit(report, guarded_bounce_lines(log))) == {
        ("2024-01-01", "q", "app", 2, 2, 1, 1, True), ("2024-01-01", "q", "APP", 5, None, 0, None, False),
        ("1970-01-01", "q", "app", 2, 1, 0, 0, False), ("2024-01-01", "new", "app", None, 1, None, 0, False),
    }


def test_dwell_percentiles_are_values_that_occur(spark):
    terms = spark.createDataFrame([("q",), ("q",), ("r",)], "term string")
    log = lines(spark, *(visit(dwell=d) for d in ("1", "2", "2", "10", "", "-3", "1234567890")), visit(query="r", bounce="1"), visit(query="Q"))
    assert rows(dwell_by_query(log, terms)) == {
        ("q", False, 7, 4, 3.75, 1, 1, 2, 2, 10, 10), ("r", True, 1, 0, *[None] * 7),
    }


@pytest.mark.parametrize("piece_ms", [1, 7, 100, 10**9])
def test_paths_do_not_depend_on_the_pieces(spark, piece_ms):
    times = [5, 5, 9, 19, 30, 31, 60, 70, 80, 90, 101]
    clicks = [("v", t, str(i), "to") for i, t in enumerate(times)] + [("w", 7, "", ""), ("w", 7, "", ""), ("", 8, "a", "b"), ("v", 0, "a", "b")]
    found = visitor_click_paths(spark.createDataFrame(clicks, "visitor_id string, event_ms long, cur_url string, to_url string"), 10, piece_ms)
    expected, start, step = {("w", 7, 1, 7, "", "")}, None, 0
    for i, t in enumerate(times):
        start, step = (t, 1) if start is None or t - times[i - 1] > 10 else (start, step + 1)
        expected.add(("v", start, step, t, str(i), "to"))
    assert rows(found) == expected


def test_history_takes_each_message_once_across_restarts(spark, scratch):
    def mini(time: str, visitor: str = "v") -> str:
        return line(8, f1=time, f3="k", f4="cur", f5="ref", f6="to", f7=visitor)

    def load(*values: str | None) -> list[tuple]:
        batch = [("mini_clicks", 0, i, None, v) for i, v in enumerate(values)]
        spark.createDataFrame(batch, MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = read_message_table(spark, f"{scratch}/feed", files_per_batch=1)
        start_click_history(stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        return sorted((r.visitor_id, r.event_ms, r.event_day) for r in read_click_history(spark, f"{scratch}/table").collect())

    assert load() == []
    first = load(mini("1704067200000"), mini("1704067200000"), mini("12"), None, "short")
    assert first == [("v", 0, "1970-01-01"), ("v", 1704067200000, "2024-01-01")]
    assert load(mini("1704067200000"), mini("1704067200000", "w")) == [*first, ("w", 1704067200000, "2024-01-01")]


def test_a_spread_log_keeps_every_line(spark, scratch):
    texts = ["a\r", "", "", "\t x \t", *map(str, range(96))]
    lines(spark, *texts).coalesce(1).write.text(f"{scratch}/log", compression="gzip", lineSep="\n")
    spread = spread_log(spark, f"{scratch}/log", f"{scratch}/parts")
    assert sorted(r.line for r in spread.collect()) == sorted(texts)
    per_file = [r["count"] for r in spread.groupBy("_metadata.file_path").count().collect()]
    assert len(per_file) == 10 and max(per_file) <= 11
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        spread_log(spark, f"{scratch}/log", f"{scratch}/parts")
