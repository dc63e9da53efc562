"""Joins: membership, dictionary lookup and the interval join around anchor times.

The interval join relates events to anchors (bounces) of the same key whose time
window holds the event. Spark would plan it as an equi-join on the key with the
window as a residual condition, whose cost is events x anchors per key: one hot
key (a crawler visitor) would land in one task and compare everything with
everything. Here the time line is cut into buckets as wide as the window, every
event falls in exactly one bucket and every anchor window touches at most two,
so the join key becomes (key, bucket): a hot key spreads over as many tasks as
its events span buckets, and each comparison group is bounded by one window's
worth of data. Only the anchors are duplicated (at most twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_list(df: DataFrame, values: DataFrame, on: str, value_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` equals some value of ``values`` exactly.

    A semi join: a value listed twice still keeps each row once. Spark broadcasts
    the list when its size in bytes allows.
    """
    value_col = value_col or on
    right = values.select(F.col(value_col).alias("_value")).distinct()
    return df.join(right, F.col(on) == F.col("_value"), "left_semi")


def lookup(
    df: DataFrame,
    dictionary: DataFrame,
    on: str,
    value: str,
    default: str | None = "",
    dictionary_key: str | None = None,
) -> DataFrame:
    """Adds ``value`` looked up by ``on`` in a one-row-per-key ``dictionary``.

    A left join, so rows without an entry keep ``default``. Spark broadcasts the
    dictionary when its size in bytes allows.
    """
    dictionary_key = dictionary_key or on
    right = dictionary.select(F.col(dictionary_key).alias("_key"), F.col(value).alias("_value"))
    joined = df.join(right, F.col(on) == F.col("_key"), "left")
    looked_up = F.col("_value") if default is None else F.coalesce(F.col("_value"), F.lit(default))
    return joined.drop("_key").withColumn(value, looked_up).drop("_value")


def has_match(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` occurs in ``other`` (a semi join).

    A semi join never repeats rows, so ``other`` may repeat keys. Both sides come
    straight from their shuffles, which lets adaptive execution split a hot key.
    """
    return df.join(other.select(on), on, "left_semi")


def lacks_match(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` occurs nowhere in ``other`` (an anti join).

    As :func:`has_match`, on the distinct keys of ``other``.
    """
    return df.join(other.select(on).distinct(), on, "left_anti")


def _bucket_width(before_ms: int, after_ms: int) -> int:
    return max(before_ms + after_ms, 1)


def bucket(ms: Column, width: int) -> Column:
    """Number of the time span of ``width`` milliseconds that holds ``ms``."""
    # Non-nullable (times are never NULL), so the optimizer adds no not-null filter
    # that would evaluate the time expression a second time below the join.
    return F.coalesce(F.floor(ms / F.lit(width)).cast("bigint"), F.lit(0).cast("bigint"))


def _bucketed_anchors(
    anchors: DataFrame, key: str, anchor_ms: str, before_ms: int, after_ms: int, keep: tuple[str, ...]
) -> DataFrame:
    width = _bucket_width(before_ms, after_ms)
    lo = bucket(F.col(anchor_ms) - F.lit(before_ms), width)
    hi = bucket(F.col(anchor_ms) + F.lit(after_ms), width)
    return anchors.select(
        F.col(key).alias("_a_key"),
        F.col(anchor_ms).alias("_a_ms"),
        *keep,
        F.explode(F.sequence(lo, hi)).alias("_a_bucket"),
    )


def _window_condition(event_ms: Column, anchor_ms: Column, before_ms: int, after_ms: int) -> Column:
    return (event_ms >= anchor_ms - F.lit(before_ms)) & (event_ms <= anchor_ms + F.lit(after_ms))


def near_anchor(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_ms: str,
    anchor_ms: str,
    before_ms: int,
    after_ms: int,
) -> DataFrame:
    """Events with some anchor of the same ``key`` such that
    ``anchor_ms - before_ms <= event_ms <= anchor_ms + after_ms`` (both ends closed).

    An interval semi join: each event is kept at most once however many windows
    hold it, and every copy of a repeated event is kept. Repeated anchors are
    collapsed before the join, as they cannot change the answer.
    """
    width = _bucket_width(before_ms, after_ms)
    a = _bucketed_anchors(anchors.select(key, anchor_ms).distinct(), key, anchor_ms, before_ms, after_ms, ())
    e = events.withColumn("_e_bucket", bucket(F.col(event_ms), width))
    cond = (
        (e[key] == a["_a_key"])
        & (e["_e_bucket"] == a["_a_bucket"])
        & _window_condition(e[event_ms], a["_a_ms"], before_ms, after_ms)
    )
    return e.join(a, cond, "left_semi").drop("_e_bucket")


def anchor_event_pairs(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_ms: str,
    anchor_ms: str,
    before_ms: int,
    after_ms: int,
    anchor_cols: tuple[str, ...] = (),
    keep_unmatched_anchors: bool = False,
) -> DataFrame:
    """Every (anchor, event) pair of the same ``key`` with the event in the anchor's window.

    Repeated rows on either side give repeated pairs. Columns: all event columns,
    then ``anchor_ms`` renamed ``_a_ms`` and the anchor columns ``anchor_cols``
    (which must not clash with event column names). Each pair is produced once:
    the event sits in one bucket and the anchor's copies sit in distinct buckets.

    With ``keep_unmatched_anchors`` the join is an outer join preserving anchors:
    an anchor also appears (once per bucket it touches) with NULL event columns,
    so aggregates per anchor see anchors without events. Such aggregates must
    ignore NULL events.
    """
    width = _bucket_width(before_ms, after_ms)
    a = _bucketed_anchors(anchors, key, anchor_ms, before_ms, after_ms, anchor_cols)
    e = events.withColumn("_e_bucket", bucket(F.col(event_ms), width))
    cond = (
        (a["_a_key"] == e[key])
        & (a["_a_bucket"] == e["_e_bucket"])
        & _window_condition(e[event_ms], a["_a_ms"], before_ms, after_ms)
    )
    joined = a.join(e, cond, "left" if keep_unmatched_anchors else "inner")
    if keep_unmatched_anchors:
        joined = joined.withColumn(key, F.col("_a_key"))
    return joined.drop("_e_bucket", "_a_bucket", "_a_key")
