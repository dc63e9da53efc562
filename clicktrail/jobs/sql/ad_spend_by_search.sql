-- Ad clicks and spend per last search before the click: DuckDB statement over the input tables registered as views.
WITH ad AS (
    SELECT string_split(line, chr(9)) AS f FROM ad_log_new
),
clicks AS (
    SELECT row_number() OVER () AS id, f[4] AS visitor_id, f[1] AS t, coalesce(CASE WHEN regexp_full_match(f[18], '-?[0-9]{1,12}(\.[0-9]{1,4})?') THEN f[18]::DECIMAL(16, 4) END, 0) AS cost
    FROM ad WHERE len(f) >= 18
),
bl AS (
    SELECT string_split(line, chr(9)) AS f FROM bounce_lines
),
searches AS (
    SELECT f[2] AS visitor_id, f[3] AS query, f[7] AS t FROM bl WHERE len(f) >= 10 AND f[1] <> '' AND f[2] <> ''
),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT t FROM clicks UNION SELECT t FROM searches) src(t)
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
credited AS (
    SELECT c.id, s.query, row_number() OVER (PARTITION BY c.id ORDER BY st.ms DESC, s.query) AS rn
    FROM clicks c JOIN tms ct ON ct.t = c.t
    JOIN searches s ON s.visitor_id = c.visitor_id
    JOIN tms st ON st.t = s.t
    WHERE ct.ms <> 0 AND st.ms <> 0 AND ct.ms - st.ms BETWEEN 0 AND 1800000
)
SELECT r.query, count(*) AS n_clicks, sum(c.cost)::DECIMAL(38, 4) AS spend
FROM clicks c LEFT JOIN credited r ON r.id = c.id AND r.rn = 1
GROUP BY r.query
