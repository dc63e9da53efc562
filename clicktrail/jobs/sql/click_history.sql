-- Distinct clicks of all platforms with their event day: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT DISTINCT topic, value, string_split(value, chr(9)) AS f FROM client_messages WHERE value IS NOT NULL
),
clicks AS (
    SELECT 'app' AS platform, f[18] AS visitor_id, f[5] AS page_id, f[6] AS kind, f[2] AS t, f[13] AS to_url, f[10] AS cur_url, f[15] AS refer_url
    FROM m WHERE topic = 'app_clicks' AND len(f) >= 18
    UNION ALL
    SELECT 'pc', f[17], NULL, f[8], f[10], f[6], f[4], f[5] FROM m WHERE topic = 'web_clicks' AND len(f) >= 17
    UNION ALL
    SELECT 'miniapp', f[8], NULL, f[4], f[2], f[7], f[5], f[6] FROM m WHERE topic = 'mini_clicks' AND len(f) >= 8
),
timed AS (
    SELECT *, CASE
        WHEN platform <> 'pc' AND regexp_full_match(t, '[0-9]{13}') THEN t::BIGINT
        WHEN platform = 'pc' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
            THEN greatest(coalesce(epoch_ms(TRY_CAST(t AS TIMESTAMP)), 0), 0)
        ELSE 0 END AS event_ms
    FROM clicks
)
SELECT platform, visitor_id, page_id, kind, event_ms, strftime(make_timestamp(event_ms * 1000), '%Y-%m-%d') AS event_day,
       to_url, cur_url, refer_url
FROM timed
