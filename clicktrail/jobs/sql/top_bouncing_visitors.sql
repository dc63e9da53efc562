-- Visitors with the most bounces: DuckDB statement over the input tables registered as views.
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
b AS (SELECT visitor_id FROM guarded WHERE bounce = '1'),
per_visitor AS (SELECT visitor_id, count(*) AS n FROM b WHERE visitor_id <> '' GROUP BY visitor_id),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, visitor_id) AS rank, visitor_id, n FROM per_visitor)
SELECT rank::INTEGER AS rank, visitor_id, n::BIGINT AS n_bounces, n::DOUBLE / (SELECT count(*) FROM b)::DOUBLE AS share
FROM ranked WHERE rank <= 20
