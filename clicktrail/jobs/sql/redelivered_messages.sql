-- Message values delivered more than once: DuckDB statement over the input tables registered as views.
SELECT topic, value, count(*)::BIGINT AS n_copies, min(kafka_ts)::TIMESTAMP AS first_ts, max(kafka_ts)::TIMESTAMP AS last_ts
FROM client_messages WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
