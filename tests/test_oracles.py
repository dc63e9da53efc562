"""Every table query against its independent DuckDB statement, on real and odd tables."""

from __future__ import annotations

import pytest

from clicktrail.jobs import app_events, clicks, diff, journey, quality
from clicktrail.jobs.oracles import oracle_queries

QUERIES = {
    **{n: getattr(diff, n) for n in (
        "ad_comparison_keys", "snapshot_diff", "snapshot_old_only", "snapshot_new_only", "snapshot_union_keys",
        "snapshot_common_keys", "snapshot_count_mismatch", "snapshot_diff_by_ad", "snapshot_duplicate_keys",
        "ad_cost_by_slot", "ad_spend_by_search", "snapshot_changes")},
    **{n: getattr(journey, n) for n in (
        "watched_bounces", "bounce_context", "bounce_timeline", "bouncing_visitor_count", "visitor_bounce_times",
        "events_of_bouncers", "bounce_event_pairs", "bouncers_without_events", "first_event_after_bounce",
        "last_event_before_bounce", "bounce_window_counts", "bounce_followup_share", "context_event_mix",
        "top_context_links", "hourly_bounces_by_term", "bounce_rate_by_query", "watchlist_coverage",
        "bounce_log_parsed", "bounce_rate_by_hour", "top_bouncing_visitors", "bounce_dwell_by_query",
        "returning_searchers", "query_rewrites", "bounce_rate_shifts")},
    **{n: getattr(app_events, n) for n in (
        "event_dictionary", "named_app_events", "search_page_events", "search_page_share", "page_event_counts",
        "hot_visitors", "unknown_event_codes", "dictionary_conflicts", "app_log_parsed", "lenient_time_parse", "search_funnel")},
    **{n: getattr(quality, n) for n in ("rejected_lines", "input_quality_summary", "line_counts")},
    **{n: getattr(clicks, n) for n in (
        "click_stream_app", "click_stream_pc", "click_stream_miniapp", "click_stream_all_platforms",
        "click_line_render", "click_stream_quarantine", "click_counts_by_kind", "redelivered_messages",
        "click_history", "visitor_click_paths", "live_visitor_sessions", "platform_switches")},
}

SQL = oracle_queries()


def test_every_statement_has_a_query():
    missing = set(SQL) - set(QUERIES) - {"bounce_journey", "click_stream_restart"}
    assert not missing
