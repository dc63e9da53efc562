-- App clicks: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(value, chr(9)) AS f
    FROM client_messages WHERE value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, f[18] AS visitor_id, f[5] AS page_id, f[6] AS kind, f[2] AS event_time, f[13] AS to_url, f[10] AS cur_url, f[15] AS refer_url FROM m WHERE topic = 'app_clicks' AND len(f) >= 18
