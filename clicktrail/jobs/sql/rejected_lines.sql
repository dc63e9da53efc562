-- Lines dropped for their width: DuckDB statement over the input tables registered as views.
SELECT 'bounce_lines' AS source, line, len(string_split(line, chr(9)))::INTEGER AS n_fields
FROM bounce_lines WHERE len(string_split(line, chr(9))) < 10
UNION ALL
SELECT 'app_lines', line, (CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) END)::INTEGER FROM app_lines WHERE (CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) END) < 59
UNION ALL
SELECT 'ad_log_old', line, len(string_split(line, chr(9)))::INTEGER FROM ad_log_old WHERE len(string_split(line, chr(9))) < 18
UNION ALL
SELECT 'ad_log_new', line, len(string_split(line, chr(9)))::INTEGER FROM ad_log_new WHERE len(string_split(line, chr(9))) < 18
UNION ALL
SELECT 'event_names', line, len(string_split(line, chr(9)))::INTEGER FROM event_names WHERE len(string_split(line, chr(9))) <> 2
