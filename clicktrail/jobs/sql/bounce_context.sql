-- Distinct search-page events near watched bounces: DuckDB statement over the input tables registered as views.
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
),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT event_time FROM watched UNION SELECT event_time FROM search) src(t)
),
tms_n AS (
    SELECT t, p.y <> '' AS matched,
           coalesce(TRY_CAST(p.y AS BIGINT), 1970) * 12 + coalesce(TRY_CAST(p.mo AS BIGINT), 1) - 1 AS tm,
           coalesce(TRY_CAST(p.d AS BIGINT), 1) AS d,
           coalesce(TRY_CAST(p.h AS BIGINT), 0) * 3600 + coalesce(TRY_CAST(p.mi AS BIGINT), 0) * 60
             + coalesce(TRY_CAST(p.s AS BIGINT), 0) AS secs
    FROM tms_p
),
tms_v AS (
    SELECT t, matched,
           (date_diff('day', DATE '1970-01-01',
                      make_date(floor(tm / 12.0)::BIGINT, (tm - 12 * floor(tm / 12.0)::BIGINT) + 1, 1))
            + d - 1) * 86400000 + secs * 1000 AS v
    FROM tms_n
),
tms AS (
    SELECT t, CASE WHEN matched AND v >= -62135596800000 THEN v ELSE 0 END::BIGINT AS ms FROM tms_v
),
near AS (
    SELECT e.* FROM search e JOIN tms et ON et.t = e.event_time
    WHERE EXISTS (
        SELECT 1 FROM watched b JOIN tms bt ON bt.t = b.event_time
        WHERE b.visitor_id = e.visitor_id AND et.ms BETWEEN bt.ms - 60000 AND bt.ms + 120000
    )
)
SELECT DISTINCT * FROM near
