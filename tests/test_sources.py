"""Line files: round trips, ordered dictionary reads across files, run outputs and guards.

Lines here are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from clicktrail.functions.render import tab_line
from clicktrail.operators.aggregates import row_counts
from clicktrail.plans.journey import event_dictionary
from clicktrail.sources.layouts import AD_LOG, APP_LOG, parse_lines
from clicktrail.sources.lines import (
    explode_lines,
    read_lines,
    read_ordered_lines,
    read_watchlist,
    reused,
    write_if_nonempty,
    write_lines,
    write_run,
)


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def test_text_round_trip_keeps_empty_fields_quotes_and_chinese(spark, scratch):
    rows = [("a", "", '"q"'), ("三体", "x,y", ""), ("", "", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(scratch, "out")
    write_lines(df.select(tab_line("a", "b", "c").alias("value")), out)
    back = [tuple(r.line.split("\t")) for r in read_lines(spark, out).collect()]
    assert sorted(back) == sorted(rows)


def test_write_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("x",)], "value string")
    out = os.path.join(scratch, "out")
    write_lines(df, out)
    with pytest.raises(Exception):
        write_lines(df, out)


def test_write_if_nonempty_creates_nothing_for_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "value string")
    assert write_if_nonempty(empty, os.path.join(scratch, "none")) is False
    assert not os.path.exists(os.path.join(scratch, "none"))
    assert write_if_nonempty(spark.createDataFrame([("x",)], "value string"), os.path.join(scratch, "one")) is True


def test_write_run_puts_outputs_side_by_side(spark, scratch):
    df = spark.createDataFrame([("x",)], "value string")
    paths = write_run({"": df, "res": df, "merge": df}, os.path.join(scratch, "run_"), 123)
    assert sorted(os.path.basename(p) for p in paths.values()) == ["run_123", "run_123merge", "run_123res"]
    with pytest.raises(Exception):
        write_run({"": df}, os.path.join(scratch, "run_"), 123)


def test_dictionary_last_line_wins_across_files(spark, scratch):
    folder = os.path.join(scratch, "dict")
    os.makedirs(folder)
    _write(os.path.join(folder, "part-0"), ["4001\ttap", "4002\tsearch", "4003\tbuy", "bad line"])
    _write(os.path.join(folder, "part-1"), ["4001\tclick", "4003\t", "4004\ta\tb", ""])
    lines = read_ordered_lines(spark, folder)
    got = {r.event_code: r.event_name for r in event_dictionary(lines, ("file", "block", "line_no")).collect()}
    assert got == {"4001": "click", "4002": "search", "4003": ""}


def test_watchlist_keeps_blank_and_spaced_terms(spark, scratch):
    path = _write(os.path.join(scratch, "watch.txt"), ["python", "", " 三体", "三体 "])
    assert [r.term for r in read_watchlist(spark, path).collect()] == ["python", "", " 三体", "三体 "]


def test_width_rules(spark):
    app = "\t".join(["x"] * 58 + ["y"])
    short_app = "\t".join(["x"] * 58 + [""]) + "\t\t"
    ad = "\t".join(["x"] * 18)
    df = spark.createDataFrame([(app,), (short_app,), (ad,), ("",)], "line string")
    assert parse_lines(df, APP_LOG, names=("visitor_id",)).count() == 1
    assert parse_lines(df, AD_LOG, names=("rdm",)).count() == 3


def test_explode_lines(spark):
    df = spark.createDataFrame([("a\nb\n",), ("c",), ("d\n\n",)], "v string")
    assert [r.v for r in explode_lines(df, "v").collect()] == ["a", "b", "c", "d"]


def test_row_counts_and_reuse(spark):
    a = spark.range(5)
    b = spark.range(3)
    with reused(a) as kept:
        got = {r.source: r.n_rows for r in row_counts(a=kept, b=b).collect()}
    assert got == {"a": 5, "b": 3}
    assert not a.is_cached


def test_last_line_wins_when_files_are_read_in_many_splits(spark, scratch):
    folder = os.path.join(scratch, "dict")
    os.makedirs(folder)
    first = [f"{4000 + i % 7}\tname{i}" for i in range(400)]
    second = [f"{4000 + i % 5}\tlater{i}" for i in range(300)]
    _write(os.path.join(folder, "part-0"), first)
    _write(os.path.join(folder, "part-1"), second)
    want = {}
    for line in first + second:
        code, name = line.split("\t")
        want[code] = name
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_ordered_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        got = {r.event_code: r.event_name for r in event_dictionary(lines, ("file", "block", "line_no")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert got == want


def test_require_width_and_dictionary_reader(spark, scratch):
    from clicktrail.plans.journey import read_event_dictionary
    from clicktrail.sources.layouts import EVENT_DICTIONARY, require_width

    df = spark.createDataFrame([("a\tb",), ("a",), ("a\tb\tc",)], "line string")
    assert [r.line for r in require_width(df, EVENT_DICTIONARY).collect()] == ["a\tb"]
    path = _write(os.path.join(scratch, "d.txt"), ["1\tx", "1\ty", "2\t"])
    assert {r.event_code: r.event_name for r in read_event_dictionary(spark, path).collect()} == {"1": "y", "2": ""}
