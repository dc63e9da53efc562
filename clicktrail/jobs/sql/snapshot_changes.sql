-- Ad clicks rewritten in one field, lost or gained: DuckDB statement over the input tables registered as views.
WITH ok AS (
    SELECT DISTINCT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM (SELECT string_split(line, chr(9)) AS f FROM ad_log_old) WHERE len(f) >= 18
),
nk AS (
    SELECT DISTINCT f[1] AS event_time, f[2] AS ip, f[4] AS visitor_id, f[5] AS ad_id, f[17] AS rdm FROM (SELECT string_split(line, chr(9)) AS f FROM ad_log_new) WHERE len(f) >= 18
),
o AS (SELECT * FROM ok EXCEPT SELECT * FROM nk),
n AS (SELECT * FROM nk EXCEPT SELECT * FROM ok)
SELECT CASE WHEN o.event_time <> n.event_time THEN 'event_time' WHEN o.ip <> n.ip THEN 'ip' WHEN o.visitor_id <> n.visitor_id THEN 'visitor_id' WHEN o.ad_id <> n.ad_id THEN 'ad_id' WHEN o.rdm <> n.rdm THEN 'rdm' END AS change,
       o.event_time, o.ip, o.visitor_id, o.ad_id, o.rdm,
       CASE WHEN o.event_time <> n.event_time THEN n.event_time WHEN o.ip <> n.ip THEN n.ip WHEN o.visitor_id <> n.visitor_id THEN n.visitor_id WHEN o.ad_id <> n.ad_id THEN n.ad_id WHEN o.rdm <> n.rdm THEN n.rdm END AS new_value
FROM o JOIN n ON (o.event_time <> n.event_time)::INT + (o.ip <> n.ip)::INT + (o.visitor_id <> n.visitor_id)::INT + (o.ad_id <> n.ad_id)::INT + (o.rdm <> n.rdm)::INT = 1
UNION ALL
SELECT 'lost', o.event_time, o.ip, o.visitor_id, o.ad_id, o.rdm, NULL FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE (o.event_time <> n.event_time)::INT + (o.ip <> n.ip)::INT + (o.visitor_id <> n.visitor_id)::INT + (o.ad_id <> n.ad_id)::INT + (o.rdm <> n.rdm)::INT = 1)
UNION ALL
SELECT 'gained', n.event_time, n.ip, n.visitor_id, n.ad_id, n.rdm, NULL FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE (o.event_time <> n.event_time)::INT + (o.ip <> n.ip)::INT + (o.visitor_id <> n.visitor_id)::INT + (o.ad_id <> n.ad_id)::INT + (o.rdm <> n.rdm)::INT = 1)
