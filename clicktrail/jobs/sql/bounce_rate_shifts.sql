-- The hour at which a query's bounce rate changed most clearly: DuckDB statement over the input tables registered as views.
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
hours AS (
    SELECT query, floor(ms / 3600000.0)::BIGINT AS hour, count(*) AS lines, count(*) FILTER (bounced) AS bounces FROM timed GROUP BY 1, 2
),
parted AS (
    SELECT h.query, h.hour,
           sum(o.lines) FILTER (o.hour < h.hour)::BIGINT AS lines_before, sum(o.bounces) FILTER (o.hour < h.hour)::BIGINT AS bounces_before,
           sum(o.lines) FILTER (o.hour >= h.hour)::BIGINT AS lines_after, sum(o.bounces) FILTER (o.hour >= h.hour)::BIGINT AS bounces_after,
           sum(o.bounces)::DOUBLE / sum(o.lines) AS rate
    FROM hours h JOIN hours o ON o.query = h.query GROUP BY 1, 2 HAVING lines_before > 0
),
counted AS (
    SELECT query, hour, unnest([
        [bounces_before, lines_before * rate], [lines_before - bounces_before, lines_before * (1 - rate)],
        [bounces_after, lines_after * rate], [lines_after - bounces_after, lines_after * (1 - rate)]]) AS c
    FROM parted
),
scored AS (
    SELECT query, hour, greatest(2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END), 0) AS score FROM counted GROUP BY 1, 2
),
best AS (
    SELECT s.query, min(s.hour) AS hour FROM scored s JOIN (SELECT query, max(score) AS top FROM scored GROUP BY 1) m ON m.query = s.query
    WHERE s.score >= m.top - 0.000001 GROUP BY 1
)
SELECT p.query, strftime(make_timestamp(p.hour * 3600000000), '%Y-%m-%d %H:00:00') AS shift_at,
       p.lines_before, p.bounces_before, p.lines_after, p.bounces_after, round(s.score, 6) AS score
FROM best b JOIN parted p ON p.query = b.query AND p.hour = b.hour JOIN scored s ON s.query = b.query AND s.hour = b.hour
