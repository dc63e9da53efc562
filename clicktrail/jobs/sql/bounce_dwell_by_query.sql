-- Dwell times of watched queries, bounced and kept: DuckDB statement over the input tables registered as views.
WITH bl AS (
    SELECT string_split(line, chr(9)) AS f FROM bounce_lines
),
kept AS (
    SELECT f[3] AS query, f[10] = '1' AS bounced,
           CASE WHEN regexp_full_match(f[9], '[0-9]{1,9}') THEN f[9]::BIGINT END AS dwell
    FROM bl WHERE len(f) >= 10 AND f[1] <> '' AND f[3] IN (SELECT term FROM watch_terms)
)
SELECT query, bounced, count(*) AS n_lines, count(dwell) AS n_dwell, avg(dwell) AS avg_dwell, min(dwell) AS min_dwell,
       quantile_disc(dwell, 0.25) AS p25, quantile_disc(dwell, 0.5) AS p50, quantile_disc(dwell, 0.75) AS p75,
       quantile_disc(dwell, 0.9) AS p90, max(dwell) AS max_dwell
FROM kept GROUP BY query, bounced
