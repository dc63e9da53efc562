-- Line counts per source and check: DuckDB statement over the input tables registered as views.
WITH bl AS (SELECT string_split(line, chr(9)) AS f FROM bounce_lines),
bk AS (SELECT f FROM bl WHERE len(f) >= 10),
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
ak AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f, (CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN 0 ELSE len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) END) AS n FROM app_lines),
akept AS (SELECT f FROM ak WHERE n >= 59),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT f[7] FROM bk UNION SELECT f[29] FROM akept) src(t)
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
SELECT 'bounce_lines' AS source, 'lines' AS "check", count(*)::BIGINT AS n_rows FROM bl
UNION ALL SELECT 'bounce_lines', 'short', count(*)::BIGINT FROM bl WHERE len(f) < 10
UNION ALL SELECT 'bounce_lines', 'empty_guard', count(*)::BIGINT FROM bk WHERE f[1] = ''
UNION ALL SELECT 'bounce_lines', 'empty_visitor', count(*)::BIGINT FROM bk WHERE f[2] = ''
UNION ALL SELECT 'bounce_lines', 'bad_time', count(*)::BIGINT FROM bk JOIN tms ON tms.t = bk.f[7] WHERE tms.ms = 0
UNION ALL SELECT 'bounce_lines', 'odd_flag', count(*)::BIGINT FROM bk WHERE f[10] NOT IN ('0', '1')
UNION ALL SELECT 'app_lines', 'lines', count(*)::BIGINT FROM ak
UNION ALL SELECT 'app_lines', 'short', count(*)::BIGINT FROM ak WHERE n < 59
UNION ALL SELECT 'app_lines', 'empty_visitor', count(*)::BIGINT FROM akept WHERE f[47] = ''
UNION ALL SELECT 'app_lines', 'bad_time', count(*)::BIGINT FROM akept JOIN tms ON tms.t = akept.f[29] WHERE tms.ms = 0
UNION ALL SELECT 'app_lines', 'unknown_code', count(*)::BIGINT FROM akept WHERE f[33] NOT IN (SELECT event_code FROM dict)
UNION ALL SELECT 'ad_log_old', 'lines', count(*)::BIGINT FROM ad_log_old
UNION ALL SELECT 'ad_log_old', 'short', count(*)::BIGINT FROM ad_log_old WHERE len(string_split(line, chr(9))) < 18
UNION ALL SELECT 'ad_log_new', 'lines', count(*)::BIGINT FROM ad_log_new
UNION ALL SELECT 'ad_log_new', 'short', count(*)::BIGINT FROM ad_log_new WHERE len(string_split(line, chr(9))) < 18
