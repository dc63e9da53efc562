-- Mini-program clicks: DuckDB statement over the input tables registered as views.
WITH m AS (
    SELECT topic, kafka_partition, kafka_offset, string_split(value, chr(9)) AS f
    FROM client_messages WHERE value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, f[8] AS visitor_id, f[4] AS kind, f[2] AS event_time, f[7] AS to_url, f[5] AS cur_url, f[6] AS refer_url FROM m WHERE topic = 'mini_clicks' AND len(f) >= 8
