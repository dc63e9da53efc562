-- Five comparison fields of both ad logs: DuckDB statement over the input tables registered as views.
WITH o AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_old),
n AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_new),
ok AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM o WHERE len(f) >= 18),
nk AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM n WHERE len(f) >= 18)
SELECT 'old' AS snapshot, * FROM ok
UNION ALL
SELECT 'new' AS snapshot, * FROM nk
