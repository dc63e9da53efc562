-- Messages the click stream rejects: DuckDB statement over the input tables registered as views.
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN value IS NULL THEN 'null' ELSE 'short' END AS reason,
       CASE WHEN value IS NULL THEN NULL ELSE len(string_split(value, chr(9))) END::INTEGER AS n_fields
FROM client_messages
WHERE topic IN ('app_clicks', 'web_clicks', 'mini_clicks')
  AND (value IS NULL OR len(string_split(value, chr(9))) <
       CASE topic WHEN 'app_clicks' THEN 18 WHEN 'web_clicks' THEN 17 ELSE 8 END)
