-- Web clicks: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(value, chr(9)) AS f
    FROM client_messages WHERE value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, f[17] AS visitor_id, f[8] AS kind, f[10] AS event_time, f[6] AS to_url, f[4] AS cur_url, f[5] AS refer_url FROM m WHERE topic = 'web_clicks' AND len(f) >= 17
