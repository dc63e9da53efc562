"""Snapshot-diff and ad-spend tables over a folder holding the old and new ad click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.plans import diff as D
from clicktrail.plans import spend
from clicktrail.plans.changes import explained_changes
from clicktrail.sources.tables import AD_LOG_NEW, AD_LOG_OLD, BOUNCE_LINES, read_table


def _lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, AD_LOG_OLD, "line"), read_table(spark, folder, AD_LOG_NEW, "line")


def counts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct key of either copy, its line count in each copy (one shuffle)."""
    return D.snapshot_counts(*_lines(spark, folder))


def ad_comparison_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Both copies cut to their five comparison fields, tagged by snapshot."""
    return D.both_comparison_keys(*_lines(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The six diff counts as one row."""
    return D.summary(counts_of(spark, folder))


def snapshot_old_only(spark: SparkSession, folder: str) -> DataFrame:
    """Every old line whose key the new copy lacks entirely, copies kept."""
    return D.old_only(counts_of(spark, folder))


def snapshot_new_only(spark: SparkSession, folder: str) -> DataFrame:
    """Every new line whose key the old copy lacks entirely, copies kept."""
    return D.new_only(counts_of(spark, folder))


def snapshot_union_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comparison keys found in either copy."""
    return D.union_of_keys(counts_of(spark, folder))


def snapshot_common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comparison keys found in both copies."""
    return D.common_of_keys(counts_of(spark, folder))


def snapshot_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose number of lines differs between the copies, with both counts."""
    return D.count_mismatches(counts_of(spark, folder))


def snapshot_diff_by_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Line and difference counts per ad id."""
    return D.summary_by_ad(counts_of(spark, folder))


def snapshot_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys occurring on two or more lines within one copy, with the number of lines."""
    return D.duplicate_keys(D.both_comparison_keys(*_lines(spark, folder)))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks rewritten in one field between the copies, and those lost or gained."""
    return explained_changes(counts_of(spark, folder))


def ad_cost_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and spend per ad slot and ad in both copies, with the difference in spend."""
    return spend.cost_by_slot(*_lines(spark, folder))


def ad_spend_by_search(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and spend of the new copy per query that the visitor searched last before the click."""
    return spend.spend_by_search(read_table(spark, folder, AD_LOG_NEW, "line"), read_table(spark, folder, BOUNCE_LINES, "line"))
