-- Clicks and visitors per platform and kind: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(value, chr(9)) AS f
    FROM client_messages WHERE value IS NOT NULL
),
allc AS (
    SELECT 'app_clicks' AS topic, 'app' AS platform, kafka_partition, kafka_offset, visitor_id, page_id, kind, event_time, to_url, cur_url, refer_url FROM (SELECT kafka_partition, kafka_offset, f[18] AS visitor_id, f[5] AS page_id, f[6] AS kind, f[2] AS event_time, f[13] AS to_url, f[10] AS cur_url, f[15] AS refer_url FROM m WHERE topic = 'app_clicks' AND len(f) >= 18) a
    UNION ALL
    SELECT 'web_clicks', 'pc', kafka_partition, kafka_offset, visitor_id, NULL, kind, event_time, to_url, cur_url, refer_url FROM (SELECT kafka_partition, kafka_offset, f[17] AS visitor_id, f[8] AS kind, f[10] AS event_time, f[6] AS to_url, f[4] AS cur_url, f[5] AS refer_url FROM m WHERE topic = 'web_clicks' AND len(f) >= 17) p
    UNION ALL
    SELECT 'mini_clicks', 'miniapp', kafka_partition, kafka_offset, visitor_id, NULL, kind, event_time, to_url, cur_url, refer_url FROM (SELECT kafka_partition, kafka_offset, f[8] AS visitor_id, f[4] AS kind, f[2] AS event_time, f[7] AS to_url, f[5] AS cur_url, f[6] AS refer_url FROM m WHERE topic = 'mini_clicks' AND len(f) >= 8) w
)
SELECT platform, kind, count(*)::BIGINT AS n_clicks, count(DISTINCT visitor_id)::BIGINT AS n_visitors
FROM allc GROUP BY platform, kind
