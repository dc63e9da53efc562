-- Visits over all platforms, parted by pauses: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT topic, value, kafka_ts, string_split(value, chr(9)) AS f FROM client_messages WHERE value IS NOT NULL
),
clicks AS (
    SELECT 'app' AS platform, topic, value, kafka_ts, f[18] AS visitor_id, f[2] AS t, f[13] AS to_url, f[10] AS cur_url
    FROM m WHERE topic = 'app_clicks' AND len(f) >= 18
    UNION ALL
    SELECT 'pc', topic, value, kafka_ts, f[17], f[10], f[6], f[4] FROM m WHERE topic = 'web_clicks' AND len(f) >= 17
    UNION ALL
    SELECT 'miniapp', topic, value, kafka_ts, f[8], f[2], f[7], f[5] FROM m WHERE topic = 'mini_clicks' AND len(f) >= 8
),
timed AS (
    SELECT *, CASE
        WHEN platform <> 'pc' AND regexp_full_match(t, '[0-9]{13}') THEN t::BIGINT
        WHEN platform = 'pc' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
            THEN greatest(coalesce(epoch_ms(TRY_CAST(t AS TIMESTAMP)), 0), 0)
        ELSE 0 END AS event_ms
    FROM clicks
),
kept AS (
    SELECT DISTINCT topic, value, platform, visitor_id, event_ms, cur_url, to_url FROM timed
    WHERE visitor_id <> '' AND event_ms <> 0 AND abs(event_ms - epoch_ms(kafka_ts)) <= 21600000
),
marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER (PARTITION BY visitor_id ORDER BY event_ms) > 1800000, true) AS opens FROM kept
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_ms) AS session FROM marked
),
bounded AS (
    SELECT *, min(event_ms) OVER w AS first_ms, max(event_ms) OVER w AS last_ms FROM numbered WINDOW w AS (PARTITION BY visitor_id, session)
)
SELECT visitor_id, first_ms AS session_start_ms, last_ms AS session_end_ms, count(*) AS n_clicks, count(DISTINCT platform) AS n_platforms,
       min(cur_url) FILTER (event_ms = first_ms) AS entry_url, max(to_url) FILTER (event_ms = last_ms) AS exit_url
FROM bounded GROUP BY visitor_id, first_ms, last_ms
