"""Column functions: lenient times, coercion rules, guarded measures, rendering."""

from __future__ import annotations

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.functions import coerce as C
from clicktrail.functions import measures as M
from clicktrail.functions.fields import field_count, split_fields
from clicktrail.functions.render import click_line, tab_line
from clicktrail.functions.times import hour_start_text, lenient_epoch_millis

TIME_CASES = {
    "2019-08-13 19:20:38": 1565724038000,
    "2019-08-13 19:20:38.5": 1565724038000,
    "2019-8-3 9:2:3": 1564822923000,
    "2019-02-30 00:00:00": 1551484800000,
    "2019-13-01 25:61:00": 1577930460000,
    "2019-08-13": 0,
    "bad": 0,
    "": 0,
    None: 0,
    "  2019-08-13   19:20:38 CST": 1565724038000,
    "2019-08-13 19:20:38123": 0,
    "0000-00-00 00:00:00": 0,
    "0001-01-01 00:00:00": -62135596800000,
    "12019-08-13 19:20:38": 0,
    "1778458361893": 0,
}


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_lenient_time_examples(spark):
    got = _one(spark, list(TIME_CASES), lenient_epoch_millis("s"))
    assert got == list(TIME_CASES.values())


def test_lenient_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = _one(spark, ["2019-08-13 19:20:38"], hour_start_text(lenient_epoch_millis("s")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2019-08-13 19:00:00"]


def test_hour_start_of_bad_time(spark):
    assert _one(spark, ["bad"], hour_start_text(lenient_epoch_millis("s"))) == ["1970-01-01 00:00:00"]


def test_text_rule(spark):
    assert _one(spark, [None, "a"], C.to_text("s")) == ["", "a"]


def test_int_rule(spark):
    values = ["42", "+7", None, "", " 7", "1.5", "1e3", "2147483648", "-12", "１２", "٣"]
    assert _one(spark, values, C.to_int("s")) == [42, 7, 0, 0, 0, 0, 0, 0, -12, 12, 3]


def test_long_rule(spark):
    assert _one(spark, ["2147483648", "9223372036854775808", "-9223372036854775808"], C.to_long("s")) == [
        2147483648,
        0,
        -9223372036854775808,
    ]


def test_float_rule(spark):
    values = [" 1.5 ", "1.5f", "1e3", "NaN", "Infinity", None, "x", "nan", "inf", "0x1p3", "3.4e39", "12,345.00", "-Infinity", "+1.5D", ".5", "5."]
    got = _one(spark, values, C.to_float("s"))
    want = [1.5, 1.5, 1000.0, float("nan"), float("inf"), 0.0, 0.0, 0.0, 0.0, 8.0, float("inf"), 0.0, float("-inf"), 1.5, 0.5, 5.0]
    for g, w in zip(got, want):
        assert (math.isnan(g) and math.isnan(w)) or g == w


def test_float_rounds_to_nearest_float32(spark):
    got = _one(spark, ["0.1"], C.to_float("s"))[0]
    assert got == struct.unpack("f", struct.pack("f", 0.1))[0]


def test_acceptance_flags(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    rows = df.select(C.accepts_integer("s").alias("i"), C.accepts_float("s").alias("f")).collect()
    assert [(r.i, r.f) for r in rows] == [(True, True), (False, False), (False, False)]


def _f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def _pairs(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_difference_and_quotient(spark):
    assert _pairs(spark, [(5, 3), (3, 5), (3, 3)], "c long, s long", M.difference("c", "s")) == [2, 0, 0]
    assert _pairs(spark, [(7, 2), (-7, 2), (7, 0), (7, -2)], "c long, b long", M.quotient("c", "b")) == [3, -3, 0, 0]


def test_rate(spark):
    got = _pairs(spark, [(1, 4), (4, 4), (5, 4), (1, 0), (-1, 4)], "c long, b long", M.rate("c", "b"))
    assert got == [0.25, 1.0, 1.0, 0.0, -0.25]


def test_rate_is_float32_division(spark):
    # Above 2**24 the operands round when made float, which changes the quotient.
    c, b = 16777217, 33554435
    got = _pairs(spark, [(c, b)], "c long, b long", M.rate("c", "b"))[0]
    assert got == _f32(_f32(c) / _f32(b))
    assert got != _f32(c / b)


def test_min_max_score(spark):
    rows = [(5, 0, 10), (0, 0, 10), (-1, 0, 10), (10, 0, 10), (11, 0, 10), (5, 3, 3)]
    assert _pairs(spark, rows, "c long, l long, h long", M.min_max_score("c", "l", "h")) == [0.5, 0, 0, 1, 1, 0]


def test_min_max_score_float_nan(spark):
    rows = [(5.0, 0.0, 10.0), (float("nan"), 0.0, 10.0), (5.0, float("nan"), 10.0), (5.0, 0.0, float("nan"))]
    assert _pairs(spark, rows, "c float, l float, h float", M.min_max_score_float("c", "l", "h")) == [0.5, 0, 0, 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6), st.integers(-10**6, 10**6)), min_size=1, max_size=20))
def test_min_max_score_stays_in_unit_range(spark, rows):
    for v in _pairs(spark, rows, "c long, l long, h long", M.min_max_score("c", "l", "h")):
        assert 0.0 <= v <= 1.0


def test_split_rules(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("\t\t",), ("",)], "s string")
    rows = df.select(
        F.size(split_fields("s")).alias("keep"),
        field_count("s", keep_trailing_empty=False).alias("drop"),
    ).collect()
    assert [(r.keep, r.drop) for r in rows] == [(4, 2), (3, 0), (1, 0)]


def test_tab_line_keeps_null_position(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(tab_line("x", "y", "z")).first()[0] == "a\t\tc"


@pytest.mark.parametrize(
    "page,want",
    [(None, "f16|f7|f9|to: f5|cur: f3|refer: f4"), ("p", "f16|p|f7|f9|to: f5|cur: f3|refer: f4"), ("", "f16||f7|f9|to: f5|cur: f3|refer: f4")],
)
def test_click_line(spark, page, want):
    df = spark.createDataFrame([("f16", "f7", "f9", "f5", "f3", "f4", page)], "v string, k string, t string, to string, cur string, ref string, page string")
    line = click_line("v", "k", "t", "to", "cur", "ref", page_id="page")
    assert df.select(line).first()[0] == want


digits = st.text(alphabet="0123456789", min_size=14, max_size=14)


@settings(max_examples=10, deadline=None)
@given(st.lists(digits, min_size=1, max_size=30))
def test_canonical_fast_path_equals_pattern_path(spark, draws):
    texts = [f"{d[0:4]}-{d[4:6]}-{d[6:8]} {d[8:10]}:{d[10:12]}:{d[12:14]}" for d in draws]
    df = spark.createDataFrame([(t, " " + t) for t in texts], "fast string, slow string")
    for r in df.select(lenient_epoch_millis("fast").alias("a"), lenient_epoch_millis("slow").alias("b")).collect():
        assert r.a == r.b
