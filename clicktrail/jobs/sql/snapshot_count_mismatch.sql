-- Keys whose copy counts differ: DuckDB statement over the input tables registered as views.
WITH o AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_old),
n AS (SELECT string_split(line, chr(9)) AS f FROM ad_log_new),
ok AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM o WHERE len(f) >= 18),
nk AS (SELECT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM n WHERE len(f) >= 18),
a AS (SELECT event_time, ip, visitor_id, ad_id, rdm, count(*) AS c FROM ok GROUP BY ALL),
b AS (SELECT event_time, ip, visitor_id, ad_id, rdm, count(*) AS c FROM nk GROUP BY ALL)
SELECT coalesce(a.event_time, b.event_time) AS event_time, coalesce(a.ip, b.ip) AS ip,
       coalesce(a.visitor_id, b.visitor_id) AS visitor_id, coalesce(a.ad_id, b.ad_id) AS ad_id,
       coalesce(a.rdm, b.rdm) AS rdm, coalesce(a.c, 0)::BIGINT AS n_old, coalesce(b.c, 0)::BIGINT AS n_new
FROM a FULL OUTER JOIN b ON a.event_time = b.event_time AND a.ip = b.ip AND a.visitor_id = b.visitor_id AND a.ad_id = b.ad_id AND a.rdm = b.rdm
WHERE coalesce(a.c, 0) <> coalesce(b.c, 0)
