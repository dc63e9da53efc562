-- Visitors with the most app events: DuckDB statement over the input tables registered as views.
WITH ak AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_lines
),
akept AS (SELECT * FROM ak WHERE len(f) >= 59),
per_visitor AS (SELECT f[47] AS visitor_id, count(*) AS n FROM akept WHERE f[47] <> '' GROUP BY f[47]),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, visitor_id) AS rank, visitor_id, n FROM per_visitor)
SELECT rank::INTEGER AS rank, visitor_id, n::BIGINT AS n_lines, n::DOUBLE / (SELECT count(*) FROM akept)::DOUBLE AS share
FROM ranked WHERE rank <= 20
