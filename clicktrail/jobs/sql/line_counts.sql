-- Rows and distinct lines per input: DuckDB statement over the input tables registered as views.
SELECT 'bounce_lines' AS source, count(*)::BIGINT AS n_rows, count(DISTINCT line)::BIGINT AS n_distinct FROM bounce_lines
UNION ALL SELECT 'app_lines', count(*)::BIGINT, count(DISTINCT line)::BIGINT FROM app_lines
UNION ALL SELECT 'ad_log_old', count(*)::BIGINT, count(DISTINCT line)::BIGINT FROM ad_log_old
UNION ALL SELECT 'ad_log_new', count(*)::BIGINT, count(DISTINCT line)::BIGINT FROM ad_log_new
UNION ALL SELECT 'event_names', count(*)::BIGINT, count(DISTINCT line)::BIGINT FROM event_names
UNION ALL SELECT 'watch_terms', count(*)::BIGINT, count(DISTINCT term)::BIGINT FROM watch_terms
