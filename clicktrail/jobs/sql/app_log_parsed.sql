-- App lines as named columns with parsed time: DuckDB statement over the input tables registered as views.
WITH ak AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_lines
),
akept AS (SELECT * FROM ak WHERE len(f) >= 59),
kept AS (
    SELECT f[29] AS event_time, f[31] AS cust_id, f[32] AS page_id, f[33] AS event_code, f[37] AS app_ip,
           f[42] AS link_url, f[43] AS click_content, f[45] AS refer_url, f[47] AS visitor_id, f[58] AS searchword
    FROM akept
),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT DISTINCT event_time FROM kept) src(t)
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
SELECT k.*, t.ms AS event_ms FROM kept k JOIN tms t ON t.t = k.event_time
