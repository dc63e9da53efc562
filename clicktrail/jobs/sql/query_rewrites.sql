-- What visitors searched for next after a bounced search: DuckDB statement over the input tables registered as views.
WITH bl AS (
    SELECT string_split(line, chr(9)) AS f FROM bounce_lines
),
guarded AS (
    SELECT f[1] AS guard, f[2] AS visitor_id, f[3] AS query, f[7] AS event_time, f[10] AS bounce
    FROM bl WHERE len(f) >= 10 AND f[1] <> ''
),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT DISTINCT event_time FROM guarded) src(t)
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
timed AS (
    SELECT g.visitor_id, g.query, t.ms, g.bounce = '1' AS bounced FROM guarded g JOIN tms t ON t.t = g.event_time WHERE t.ms <> 0
),
searches AS (
    SELECT visitor_id, query, ms, bool_or(bounced) AS bounced FROM timed WHERE visitor_id <> '' GROUP BY 1, 2, 3
),
followed AS (
    SELECT s.visitor_id, s.query, n.query AS next_query, n.bounced AS next_bounced,
           row_number() OVER (PARTITION BY s.visitor_id, s.query, s.ms ORDER BY n.ms, n.query) AS place
    FROM searches s LEFT JOIN searches n
      ON n.visitor_id = s.visitor_id AND n.query <> s.query AND n.ms > s.ms AND n.ms <= s.ms + 1800000
    WHERE s.bounced
)
SELECT query, next_query, count(*) AS n_searches, count(DISTINCT visitor_id) AS n_visitors, count(*) FILTER (NOT next_bounced) AS n_kept
FROM followed WHERE place = 1 GROUP BY 1, 2
