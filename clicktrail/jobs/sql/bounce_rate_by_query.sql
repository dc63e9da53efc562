-- Bounce rate of every query: DuckDB statement over the input tables registered as views.
WITH bl AS (
    SELECT string_split(line, chr(9)) AS f FROM bounce_lines
),
guarded AS (
    SELECT f[1] AS guard, f[2] AS visitor_id, f[3] AS query, f[7] AS event_time, f[10] AS bounce
    FROM bl WHERE len(f) >= 10 AND f[1] <> ''
),
watched AS (
    SELECT query, visitor_id, event_time FROM guarded
    WHERE bounce = '1' AND query IN (SELECT term FROM watch_terms)
)
SELECT query, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE bounce = '1')::BIGINT AS n_bounces,
       (CASE WHEN (count(*)) <= 0 THEN 0 WHEN (count(*) FILTER (WHERE bounce = '1')) >= (count(*)) THEN 1 ELSE CAST((count(*) FILTER (WHERE bounce = '1')) AS FLOAT) / CAST((count(*)) AS FLOAT) END)::FLOAT AS bounce_rate
FROM guarded GROUP BY query
