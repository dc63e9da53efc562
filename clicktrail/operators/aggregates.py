"""Aggregates: last value per key, ranked top-k, sorted time lists, counts and shares.

All of them aggregate partially before the shuffle, so a hot key costs one
partial row per task rather than all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: str, value: str, order: tuple[str, ...]) -> DataFrame:
    """One row per ``key`` with the ``value`` of its last row in ``order``."""
    position = F.struct(*order)
    return df.groupBy(key).agg(F.max_by(F.col(value), position).alias(value))


def top_k(
    df: DataFrame, count_col: str, key: str, k: int, rank: str = "rank", skip_key: str | None = None
) -> DataFrame:
    """The ``k`` rows with the largest ``count_col``, ties by ``key`` ascending, ranked 1..k.

    The limit is planned as a per-partition top-k and one merge of k rows per
    partition; the rank is then numbered over at most k rows. Rows whose key is
    ``skip_key`` are ranked last and dropped after the limit, which keeps ``df``
    itself unfiltered, so another use of the same aggregate shares its shuffle.
    """
    ordering = (F.col(count_col).desc(), F.col(key).asc())
    if skip_key is None:
        top = df.orderBy(*ordering).limit(k)
    else:
        top = df.orderBy((F.col(key) == skip_key).asc(), *ordering).limit(k).where(F.col(key) != skip_key)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).alias(rank), *df.columns)


def sorted_value_list(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per ``key`` with all of its ``value`` s sorted ascending, repeats kept.

    Equal values are counted before they are gathered, so the aggregation buffer
    holds one entry per distinct value (log times have second resolution, so a
    visitor has at most one entry per second) and the list is expanded once.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_pairs"))
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p[value], p["_n"].cast("int"))))
    return gathered.select(key, expanded.alias(name))


def distinct_keys(df: DataFrame, key: str, name: str = "n_keys") -> DataFrame:
    """Exact number of distinct ``key`` values (the empty string counts as one), as one row."""
    return df.agg(F.count_distinct(key).alias(name))


def row_counts(**inputs: DataFrame) -> DataFrame:
    """Rows of each named input, counted in one job: (source, n_rows)."""
    tagged = None
    for name, df in inputs.items():
        part = df.select(F.lit(name).alias("source"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))


def match_share(df: DataFrame, predicate: Column, by: tuple[str, ...] = (), n: str = "n_rows", n_match: str = "n_match", share: str = "share") -> DataFrame:
    """Count of rows, count meeting ``predicate``, and their ratio as a double (NULL for no rows)."""
    aggs = [F.count(F.lit(1)).alias(n), F.count_if(predicate).alias(n_match)]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.withColumn(share, F.try_divide(F.col(n_match).cast("double"), F.col(n).cast("double")))


# Copies generated per array in repeat_rows; bounds the size of any one array.
REPEAT_CHUNK = 4096


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row repeated ``times`` times (0 removes it); the ``times`` column is dropped.

    Copies are generated in chunks of at most ``REPEAT_CHUNK``, which are dealt to all
    tasks, so a key counted millions of times becomes neither one huge array nor one huge task.
    """
    cols = [c for c in df.columns if c != times]
    n = F.col(times).cast("bigint")
    last_chunk = F.floor((n - 1) / F.lit(REPEAT_CHUNK)).cast("bigint")
    chunked = df.where(n > 0).select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
    chunked = chunked.repartition("_chunk", *cols)
    in_chunk = F.least(F.lit(REPEAT_CHUNK).cast("bigint"), F.col("_n") - F.col("_chunk") * REPEAT_CHUNK).cast("int")
    return chunked.select(*cols, F.explode(F.array_repeat(F.lit(True), in_chunk)).alias("_copy")).drop("_copy")
