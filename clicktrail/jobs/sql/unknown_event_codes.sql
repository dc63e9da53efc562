-- App event codes missing from the dictionary: DuckDB statement over the input tables registered as views.
WITH dl AS (
    SELECT file, line_no, string_split(line, chr(9)) AS f FROM event_names
),
dict AS (
    SELECT event_code, event_name FROM (
        SELECT f[1] AS event_code, f[2] AS event_name,
               row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
        FROM dl WHERE len(f) = 2
    ) t WHERE rn = 1
),
ak AS (
    SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM app_lines
),
akept AS (SELECT * FROM ak WHERE len(f) >= 59)
SELECT f[33] AS event_code, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE f[32] = '1038' OR (f[32] = '1020' AND f[33] = '4002'))::BIGINT AS n_search_lines
FROM akept WHERE f[33] NOT IN (SELECT event_code FROM dict)
GROUP BY f[33]
