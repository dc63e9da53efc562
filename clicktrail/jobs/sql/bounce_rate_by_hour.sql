-- Bounce rate per UTC hour: DuckDB statement over the input tables registered as views.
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
)
SELECT strftime(make_timestamp(((t.ms) // 3600000) * 3600000 * 1000), '%Y-%m-%d %H:00:00') AS hour_start, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE g.bounce = '1')::BIGINT AS n_bounces,
       (CASE WHEN (count(*)) <= 0 THEN 0 WHEN (count(*) FILTER (WHERE g.bounce = '1')) >= (count(*)) THEN 1 ELSE CAST((count(*) FILTER (WHERE g.bounce = '1')) AS FLOAT) / CAST((count(*)) AS FLOAT) END)::FLOAT AS bounce_rate
FROM guarded g JOIN tms t ON t.t = g.event_time
GROUP BY 1
