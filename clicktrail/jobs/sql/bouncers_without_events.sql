-- Bouncing visitors without search-page events: DuckDB statement over the input tables registered as views.
WITH bl AS (
    SELECT string_split(line, chr(9)) AS f FROM bounce_lines
),
guarded AS (
    SELECT f[1] AS guard, f[2] AS visitor_id, f[3] AS query, f[7] AS event_time, f[10] AS bounce
    FROM bl WHERE len(f) >= 10 AND f[1] <> ''
),
watched AS (
    SELECT query, visitor_id, event_time FROM guarded
    WHERE bounce = '1' AND query IN (SELECT term FROM watch_terms)
),
dl AS (
    SELECT file, line_no, string_split(line, chr(9)) AS f FROM event_names
),
dict AS (
    SELECT event_code, event_name FROM (
        SELECT f[1] AS event_code, f[2] AS event_name,
               row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
        FROM dl WHERE len(f) = 2
    ) t WHERE rn = 1
),
al AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_lines
),
named AS (
    SELECT a.f[47] AS visitor_id, a.f[29] AS event_time, a.f[32] AS page_id, a.f[33] AS event_code,
           coalesce(d.event_name, '') AS event_name, a.f[42] AS link_url, a.f[43] AS click_content,
           a.f[45] AS refer_url
    FROM al a LEFT JOIN dict d ON a.f[33] = d.event_code
    WHERE len(a.f) >= 59
),
search AS (
    SELECT * FROM named
    WHERE visitor_id <> '' AND event_name <> ''
      AND (page_id = '1038' OR (page_id = '1020' AND event_code = '4002'))
)
SELECT visitor_id, count(*)::BIGINT AS n_bounces FROM watched
WHERE visitor_id <> '' AND visitor_id NOT IN (SELECT visitor_id FROM search)
GROUP BY visitor_id
