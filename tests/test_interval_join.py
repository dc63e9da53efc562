"""The bucketed interval join against brute force, with Hypothesis-made events and anchors."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.operators.joins import anchor_event_pairs, near_anchor

keys = st.sampled_from(["a", "b", ""])
times = st.integers(min_value=-5, max_value=40)
rows = st.lists(st.tuples(keys, times), max_size=25)
windows = st.tuples(st.integers(0, 7), st.integers(0, 7))


def _frames(spark, events, anchors):
    e = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(events)], "k string, t long, i long")
    a = spark.createDataFrame(anchors, "k string, at long")
    return e, a


def _near(events, anchors, before, after):
    return Counter(
        (k, t, i)
        for i, (k, t) in enumerate(events)
        if any(k == ak and at - before <= t <= at + after for ak, at in anchors)
    )


@settings(max_examples=20, deadline=None)
@given(rows, rows, windows)
def test_semi_join_equals_brute_force(spark, events, anchors, window):
    before, after = window
    e, a = _frames(spark, events, anchors)
    got = Counter(tuple(r) for r in near_anchor(e, a, "k", "t", "at", before, after).collect())
    assert got == _near(events, anchors, before, after)


@settings(max_examples=15, deadline=None)
@given(rows, rows, windows)
def test_pairs_equal_brute_force(spark, events, anchors, window):
    before, after = window
    e, a = _frames(spark, events, anchors)
    got = Counter(
        (r.k, r.t, r.i, r._a_ms) for r in anchor_event_pairs(e, a, "k", "t", "at", before, after).collect()
    )
    want = Counter(
        (k, t, i, at)
        for i, (k, t) in enumerate(events)
        for ak, at in anchors
        if k == ak and at - before <= t <= at + after
    )
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows, rows, windows)
def test_repeated_anchor_and_wider_window(spark, events, anchors, window):
    before, after = window
    e, a = _frames(spark, events, anchors)
    base = Counter(tuple(r) for r in near_anchor(e, a, "k", "t", "at", before, after).collect())
    doubled = a.unionByName(a)
    assert Counter(tuple(r) for r in near_anchor(e, doubled, "k", "t", "at", before, after).collect()) == base
    wider = Counter(tuple(r) for r in near_anchor(e, a, "k", "t", "at", before + 3, after + 3).collect())
    assert not (base - wider)
