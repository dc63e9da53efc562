-- Searches and bounces per watched term: DuckDB statement over the input tables registered as views.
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
),
per_query AS (
    SELECT query, count(*) AS n_lines, count(*) FILTER (WHERE bounce = '1') AS n_bounces,
           count(DISTINCT visitor_id) FILTER (WHERE bounce = '1') AS n_visitors
    FROM guarded GROUP BY query
)
SELECT t.term, coalesce(p.n_lines, 0)::BIGINT AS n_lines, coalesce(p.n_bounces, 0)::BIGINT AS n_bounces,
       coalesce(p.n_visitors, 0)::BIGINT AS n_visitors
FROM (SELECT DISTINCT term FROM watch_terms) t LEFT JOIN per_query p ON p.query = t.term
