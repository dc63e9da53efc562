"""Physical plans: no Python in the data path, no nested-loop or cartesian joins, pruned scans,
and the interval join keyed on (visitor, time bucket)."""

from __future__ import annotations

import pytest

from clicktrail.jobs import app_events, diff, journey, quality, report
from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = {
    "bounce_context": journey.bounce_context,
    "bounce_timeline": journey.bounce_timeline,
    "bounce_event_pairs": journey.bounce_event_pairs,
    "bounce_window_counts": journey.bounce_window_counts,
    "first_event_after_bounce": journey.first_event_after_bounce,
    "last_event_before_bounce": journey.last_event_before_bounce,
    "bounce_followup_share": journey.bounce_followup_share,
    "context_event_mix": journey.context_event_mix,
    "visitor_bounce_times": journey.visitor_bounce_times,
    "watchlist_coverage": journey.watchlist_coverage,
    "snapshot_diff": diff.snapshot_diff,
    "snapshot_old_only": diff.snapshot_old_only,
    "snapshot_diff_by_ad": diff.snapshot_diff_by_ad,
    "query_metrics": report.query_metrics,
    "query_scores_normalized": report.query_scores_normalized,
    "hot_visitors": app_events.hot_visitors,
    "input_quality_summary": quality.input_quality_summary,
}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_and_no_nested_loops(spark, name):
    plan = plan_text(BATCH_QUERIES[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name}: {node}"


def test_near_miss_python_runs_after_aggregation(spark):
    plan = plan_text(journey.near_miss_queries(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan
    # The normal form is computed above the per-query aggregate, not on raw lines.
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_interval_join_is_keyed_on_visitor_and_bucket(spark):
    plan = plan_text(journey.bounce_context(spark, data_dir("sf0.001")))
    assert "LeftSemi" in plan
    assert "_e_bucket" in plan and "_a_bucket" in plan


def test_report_scan_reads_only_used_columns(spark):
    df = report.platform_metrics(spark, data_dir("sf0.001"))
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        for unused in ("score", "gmv", "dwell_ms", "updated_at", "query", "bounces"):
            assert unused not in line, line


def test_scored_metrics_read_the_checkpointed_aggregate(spark):
    # The per-query sums are materialised once; bounds and scores read them, not the raw report.
    plan = plan_text(report.query_metrics(spark, data_dir("sf0.001")))
    assert "FileScan parquet" not in plan


def test_diff_counts_in_one_shuffle_of_the_keys(spark):
    plan = plan_text(diff.snapshot_diff(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_inputs_are_spread_only_on_request(spark):
    from clicktrail.sources.tables import read_table

    folder = data_dir("sf0.001")
    assert "RoundRobinPartitioning" not in plan_text(read_table(spark, folder, "app_lines", "line"))
    spread = read_table(spark, folder, "app_lines", "line", partitions=5)
    assert "RoundRobinPartitioning(5)" in plan_text(spread)
    assert spread.count() == read_table(spark, folder, "app_lines").count()
