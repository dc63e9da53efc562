"""Snapshot diff: reconcile an old and a new copy of the ad click log.

Lines with at least 18 tab-separated fields (trailing empty fields kept) are
compared on five fields - time, ip, visitor, ad id and request token - as exact
text. All results come from one per-key count of both copies (one shuffle):

* the six-count summary (rows per copy, distinct keys in either and in both,
  rows only in each copy);
* ``old_only`` / ``new_only``: every copy of a line whose key the other copy
  lacks entirely, as an anti join keeps them;
* per-ad breakdowns, duplicate keys and count mismatches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.render import tab_line
from clicktrail.operators.sets import common_keys, diff_summary, key_counts, only_in, union_keys
from clicktrail.session import checkpointed
from clicktrail.sources.layouts import AD_LOG, parse_lines
from clicktrail.sources.lines import read_lines, write_if_nonempty

KEY_COLUMNS = ("event_time", "ip", "visitor_id", "ad_id", "rdm")
SUMMARY_COLUMNS = ("old_rows", "new_rows", "union_rows", "common_rows", "old_only_rows", "new_only_rows")


def comparison_keys(ad_lines: DataFrame, line: str = "line") -> DataFrame:
    """The five comparison fields of every usable ad log line, repeats kept."""
    return parse_lines(ad_lines, AD_LOG, line, names=KEY_COLUMNS)


def both_comparison_keys(old_lines: DataFrame, new_lines: DataFrame, line: str = "line") -> DataFrame:
    """Comparison keys of both copies, tagged ``snapshot`` = 'old' or 'new'."""
    old = comparison_keys(old_lines, line).select(F.lit("old").alias("snapshot"), *KEY_COLUMNS)
    new = comparison_keys(new_lines, line).select(F.lit("new").alias("snapshot"), *KEY_COLUMNS)
    return old.unionByName(new)


def snapshot_counts(old_lines: DataFrame, new_lines: DataFrame, line: str = "line") -> DataFrame:
    """Per distinct key of either copy: the key, ``n_old`` and ``n_new``."""
    return key_counts(comparison_keys(old_lines, line), comparison_keys(new_lines, line), KEY_COLUMNS)


def old_only(counts: DataFrame) -> DataFrame:
    return only_in(counts, KEY_COLUMNS, "n_old", "n_new")


def new_only(counts: DataFrame) -> DataFrame:
    return only_in(counts, KEY_COLUMNS, "n_new", "n_old")


def union_of_keys(counts: DataFrame) -> DataFrame:
    return union_keys(counts, KEY_COLUMNS)


def common_of_keys(counts: DataFrame) -> DataFrame:
    return common_keys(counts, KEY_COLUMNS)


def summary(counts: DataFrame) -> DataFrame:
    """The six counts as one row."""
    return diff_summary(counts).select(*SUMMARY_COLUMNS)


def summary_by_ad(counts: DataFrame) -> DataFrame:
    """Row and difference counts per ad id."""
    s = diff_summary(counts, by=("ad_id",))
    return s.select("ad_id", "old_rows", "new_rows", "old_only_rows", "new_only_rows")


def count_mismatches(counts: DataFrame) -> DataFrame:
    """Keys whose number of copies differs between the two snapshots."""
    return counts.where(F.col("n_old") != F.col("n_new")).select(*KEY_COLUMNS, "n_old", "n_new")


def duplicate_keys(tagged_keys: DataFrame) -> DataFrame:
    """(snapshot, key) pairs occurring on two or more lines of that snapshot."""
    return (
        tagged_keys.groupBy("snapshot", *KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


@dataclass
class DiffResult:
    """Outcome of :func:`run_snapshot_diff`: the counts and where differences were written."""

    summary: DataFrame
    counts: dict[str, int]
    old_only_path: str | None
    new_only_path: str | None


def run_snapshot_diff(
    spark: SparkSession, old_path: str, new_path: str, old_only_out: str, new_only_out: str
) -> DiffResult:
    """The whole diff job over two text logs.

    Reads both copies as lines, counts keys in one shuffle, and writes each
    difference as tab-joined lines only when it has rows: an empty difference
    creates no folder. Existing output folders are never overwritten.
    """
    counts = snapshot_counts(read_lines(spark, old_path), read_lines(spark, new_path))
    counts = checkpointed(counts)
    result = summary(counts)
    row = result.first()
    values = {c: int(row[c]) for c in SUMMARY_COLUMNS}
    wrote_old = write_if_nonempty(old_only(counts).select(tab_line(*KEY_COLUMNS).alias("value")), old_only_out, values["old_only_rows"])
    wrote_new = write_if_nonempty(new_only(counts).select(tab_line(*KEY_COLUMNS).alias("value")), new_only_out, values["new_only_rows"])
    summary_df = spark.createDataFrame([tuple(values[c] for c in SUMMARY_COLUMNS)], ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS))
    return DiffResult(summary_df, values, old_only_out if wrote_old else None, new_only_out if wrote_new else None)
