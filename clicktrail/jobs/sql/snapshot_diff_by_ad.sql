-- Diff counts per ad: DuckDB statement over the input tables registered as views.
WITH o AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_old),
n AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_new),
ok AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM o WHERE len(f) >= 18),
nk AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM n WHERE len(f) >= 18),
sides AS (
    SELECT 'old' AS side, ad_id, EXISTS (SELECT 1 FROM nk WHERE nk.event_time = ok.event_time AND nk.ip = ok.ip AND nk.visitor_id = ok.visitor_id AND nk.ad_id = ok.ad_id AND nk.rdm = ok.rdm) AS in_other FROM ok
    UNION ALL
    SELECT 'new' AS side, ad_id, EXISTS (SELECT 1 FROM ok WHERE ok.event_time = nk.event_time AND ok.ip = nk.ip AND ok.visitor_id = nk.visitor_id AND ok.ad_id = nk.ad_id AND ok.rdm = nk.rdm) AS in_other FROM nk
)
SELECT ad_id,
       count(*) FILTER (WHERE side = 'old')::BIGINT AS old_rows,
       count(*) FILTER (WHERE side = 'new')::BIGINT AS new_rows,
       count(*) FILTER (WHERE side = 'old' AND NOT in_other)::BIGINT AS old_only_rows,
       count(*) FILTER (WHERE side = 'new' AND NOT in_other)::BIGINT AS new_only_rows
FROM sides GROUP BY ad_id
