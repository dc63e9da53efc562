"""The whole bounce-journey job on hand-made text logs with a known answer.

All log rows here are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from clicktrail.jobs.journey import run_bounce_journey

DAY = "2019-08-13 "


def bounce_line(guard, visitor, query, time, flag, width=10):
    f = ["x"] * width
    f[0], f[1], f[2], f[6] = guard, visitor, query, time
    if width > 9:
        f[9] = flag
    return "\t".join(f)


def app_line(visitor, time, page, code, last="x", link="l", content="c", refer="r"):
    f = ["x"] * 59
    f[46], f[28], f[31], f[32], f[41], f[42], f[44], f[58] = visitor, time, page, code, link, content, refer, last
    return "\t".join(f)


BOUNCES = {
    "b1": bounce_line("x", "u1", "python", DAY + "10:00:00", "1"),
    "b2": bounce_line("x", "u1", "三体", DAY + "10:01:00", "1"),
    "b3": bounce_line("x", "u2", "python", DAY + "10:00:00", "0"),
    "b4": bounce_line("x", "u3", "Python", DAY + "10:00:00", "1"),
    "b5": bounce_line("", "u4", "python", DAY + "10:00:00", "1"),
    "b6": bounce_line("x", "", "python", DAY + "10:00:00", "1"),
    "b7": bounce_line("x", "u5", "python", DAY + "10:00:00", "1", width=9),
    "b8": bounce_line("x", "u6", "python", "bad", "1"),
}

APP = {
    "a1": app_line("u1", DAY + "09:59:00", "1038", "4001"),
    "a2": app_line("u1", DAY + "09:58:59", "1038", "4001"),
    "a3": app_line("u1", DAY + "10:03:00", "1038", "4001"),
    "a4": app_line("u1", DAY + "10:03:01", "1038", "4001"),
    "a5": app_line("u1", DAY + "10:00:30", "1020", "4002"),
    "a6": app_line("u1", DAY + "10:00:30", "1020", "4002"),
    "a7": app_line("u1", DAY + "10:00:30", "1020", "4001"),
    "a8": app_line("u1", DAY + "10:00:30", "1038", "4003"),
    "a9": app_line("u1", DAY + "10:00:30", "1038", "4004"),
    "a10": app_line("u1", DAY + "10:00:40", "1038", "4001", last=""),
    "a11": app_line("", DAY + "10:00:30", "1038", "4001"),
    "a12": app_line("u2", DAY + "10:00:30", "1038", "4001"),
    "a13": app_line("u6", "worse", "1038", "4001"),
    "a14": app_line("u1", DAY + "10:00:50.5", "1038", "4001"),
}

NAMES = {"4001": "click", "4002": "search", "4003": ""}


def event_row(key):
    f = APP[key].split("\t")
    return "\t".join([f[46], f[28], f[31], f[32], NAMES.get(f[32], ""), f[41], f[42], f[44]])


def bounce_row(key):
    f = BOUNCES[key].split("\t")
    return "\t".join([f[1], f[6], f[2], "1", "", "", "", ""])


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def journey(spark, scratch):
    inputs = os.path.join(scratch, "in")
    os.makedirs(os.path.join(inputs, "dict"))
    bounce = _write(inputs, "bounce.txt", BOUNCES.values())
    app = _write(inputs, "app.txt", APP.values())
    watch = _write(inputs, "watch.txt", ["python", "三体"])
    _write(os.path.join(inputs, "dict"), "part-0", ["4002\tsearch", "4001\ttap", "4001\tclick", "4003\t", "4004\ta\tb"])
    result = run_bounce_journey(
        spark, bounce, watch, os.path.join(inputs, "dict"), app, os.path.join(scratch, "out", "run"), 1, 2, stamp=7
    )
    return result


def _read(spark, path):
    return [r[0] for r in spark.read.text(path).collect()]


def test_bounces_in_order(spark, journey):
    want = [f"{q}\t{v}\t{t}" for q, v, t in (
        ("python", "", DAY + "10:00:00"),
        ("python", "u1", DAY + "10:00:00"),
        ("python", "u6", "bad"),
        ("三体", "u1", DAY + "10:01:00"),
    )]
    assert _read(spark, journey.bounces_path) == want


def test_context_in_order(spark, journey):
    want = sorted({event_row(k) for k in ("a1", "a5", "a14", "a3", "a13")}, key=lambda s: s.split("\t"))
    got = _read(spark, journey.context_path)
    assert got == [event_row(k) for k in ("a1", "a5", "a14", "a3", "a13")]
    assert sorted(got, key=lambda s: s.split("\t")) == want
    assert [tuple(r) for r in journey.context.collect()] == [tuple(event_row(k).split("\t")) for k in ("a1", "a5", "a14", "a3", "a13")]


def test_returned_context_is_not_sorted_again(journey):
    plan = journey.context._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" in plan and "Exchange" not in plan and "Sort" not in plan


def test_timeline_in_order(spark, journey):
    got = _read(spark, journey.timeline_path)
    want = [bounce_row("b6"), event_row("a1"), bounce_row("b1"), event_row("a5"), event_row("a6"),
            event_row("a14"), bounce_row("b2"), event_row("a3"), bounce_row("b8"), event_row("a13")]
    assert got == want


def test_counts(journey):
    assert journey.bouncing_visitors == 3
    assert journey.line_counts == {"bounce_log": 8, "watchlist": 2, "event_dictionary": 5, "app_log": 14}


def test_outputs_sit_beside_each_other(journey):
    assert journey.bounces_path.endswith("run7")
    assert journey.context_path.endswith("run7res")
    assert journey.timeline_path.endswith("run7merge")


def test_existing_output_is_not_overwritten(spark, journey, scratch):
    inputs = os.path.join(scratch, "in")
    with pytest.raises(Exception):
        run_bounce_journey(
            spark, os.path.join(inputs, "bounce.txt"), os.path.join(inputs, "watch.txt"), os.path.join(inputs, "dict"),
            os.path.join(inputs, "app.txt"), os.path.join(scratch, "out", "run"), 1, 2, stamp=7,
        )


def test_window_arguments_are_validated():
    from clicktrail.plans.journey import window_ms

    assert window_ms(None, None) == (60_000, 120_000)
    assert window_ms(720, 1440) == (43_200_000, 86_400_000)
    with pytest.raises(ValueError):
        window_ms(1, None)
    with pytest.raises(ValueError):
        window_ms(-1, 2)


@pytest.mark.parametrize("missing", ["watched bounce", "watch list", "dictionary"])
def test_input_without_matches(spark, scratch, missing):
    watched = {"watched bounce": ["never searched"], "watch list": [], "dictionary": ["python"]}[missing]
    names = [] if missing == "dictionary" else [f"{code}\t{name}" for code, name in NAMES.items()]
    logs = {"bounces": BOUNCES.values(), "terms": watched, "names": names, "app": APP.values()}
    paths = {}
    for name, lines in logs.items():
        paths[name] = os.path.join(scratch, name)
        with open(paths[name], "w", encoding="utf-8") as fh:
            fh.writelines(f"{line}\n" for line in lines)
    result = run_bounce_journey(
        spark, paths["bounces"], paths["terms"], paths["names"], paths["app"], f"{scratch}/out_", 1, 2, stamp=1, app_log_partitions=3
    )
    assert result.context.collect() == []
    assert result.line_counts == {"bounce_log": len(BOUNCES), "watchlist": len(watched), "event_dictionary": len(names), "app_log": len(APP)}
    assert all(os.path.isdir(p) for p in (result.bounces_path, result.context_path, result.timeline_path))
