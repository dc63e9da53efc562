-- Searches that reach a cart and an order, per search word: DuckDB statement over the input tables registered as views.
WITH dl AS (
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
lines AS (
    SELECT f[47] AS visitor_id, f[29] AS t, f[33] AS event_code, f[58] AS searchword FROM al WHERE len(f) >= 59 AND f[47] <> ''
),
tms_p AS (
    SELECT t, regexp_extract(t, '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})([^0-9]|$)', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM (SELECT DISTINCT t FROM lines) src(t)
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
events AS (
    SELECT DISTINCT l.visitor_id, m.ms, l.event_code, l.searchword, d.event_name
    FROM lines l JOIN tms m ON m.t = l.t LEFT JOIN dict d ON d.event_code = l.event_code WHERE m.ms <> 0
),
searches AS (
    SELECT DISTINCT visitor_id, searchword, ms FROM events WHERE event_code = '4002' AND searchword <> ''
),
reached AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM events c WHERE c.visitor_id = s.visitor_id AND c.event_name = 'add_cart'
                   AND c.ms BETWEEN s.ms AND s.ms + 1800000) AS cart,
           EXISTS (SELECT 1 FROM events c JOIN events o ON o.visitor_id = c.visitor_id AND o.ms >= c.ms
                   WHERE c.visitor_id = s.visitor_id AND c.event_name = 'add_cart' AND o.event_name = 'order_submit'
                   AND c.ms >= s.ms AND o.ms <= s.ms + 1800000) AS ordered
    FROM searches s
)
SELECT searchword, count(*) AS n_searches, count(DISTINCT visitor_id) AS n_visitors,
       count(*) FILTER (cart) AS n_carts, count(*) FILTER (ordered) AS n_orders,
       (n_carts::FLOAT / n_searches::FLOAT)::FLOAT AS cart_rate, (n_orders::FLOAT / n_searches::FLOAT)::FLOAT AS order_rate
FROM reached GROUP BY searchword
