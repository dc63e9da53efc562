"""Bag comparison of two datasets on a key, in one keyed shuffle.

Both sides are tagged, unioned and grouped by the key once, giving per key the
number of rows on each side. Union, intersection and both differences (with
every copy of a row whose key the other side lacks, as an anti join keeps them)
all derive from that one aggregate, instead of one shuffle of both inputs per
set operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.aggregates import repeat_rows


def key_counts(left: DataFrame, right: DataFrame, keys: tuple[str, ...], n_left: str = "n_old", n_right: str = "n_new") -> DataFrame:
    """One row per distinct key of either side: the key and its row count on each side."""
    tagged = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*keys).agg(
        F.sum("_l").cast("bigint").alias(n_left), F.sum("_r").cast("bigint").alias(n_right)
    )


def only_in(counts: DataFrame, keys: tuple[str, ...], side: str, other: str) -> DataFrame:
    """Every copy of each ``side`` row whose key the ``other`` side lacks (anti join semantics)."""
    return repeat_rows(counts.where(F.col(other) == 0).select(*keys, side), side)


def union_keys(counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct keys found on either side."""
    return counts.select(*keys)


def common_keys(counts: DataFrame, keys: tuple[str, ...], n_left: str = "n_old", n_right: str = "n_new") -> DataFrame:
    """Distinct keys found on both sides."""
    return counts.where((F.col(n_left) > 0) & (F.col(n_right) > 0)).select(*keys)


def diff_summary(counts: DataFrame, n_left: str = "n_old", n_right: str = "n_new", by: tuple[str, ...] = ()) -> DataFrame:
    """Row counts of each side, distinct keys in either and in both, and rows only on each side.

    Empty inputs give zeros, never NULL.
    """
    zero = F.lit(0).cast("bigint")
    l, r = F.col(n_left), F.col(n_right)
    aggs = [
        F.coalesce(F.sum(l), zero).cast("bigint").alias("old_rows"),
        F.coalesce(F.sum(r), zero).cast("bigint").alias("new_rows"),
        F.count(F.lit(1)).alias("union_rows"),
        F.count_if((l > 0) & (r > 0)).alias("common_rows"),
        F.coalesce(F.sum(F.when(r == 0, l)), zero).cast("bigint").alias("old_only_rows"),
        F.coalesce(F.sum(F.when(l == 0, r)), zero).cast("bigint").alias("new_only_rows"),
    ]
    return counts.groupBy(*by).agg(*aggs) if by else counts.agg(*aggs)
