-- Event-code dictionary, last line wins: DuckDB statement over the input tables registered as views.
WITH dl AS (
    SELECT file, line_no, string_split(line, chr(9)) AS f FROM event_names
),
dict AS (
    SELECT event_code, event_name FROM (
        SELECT f[1] AS event_code, f[2] AS event_name,
               row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, line_no DESC) AS rn
        FROM dl WHERE len(f) = 2
    ) t WHERE rn = 1
)
SELECT event_code, event_name FROM dict
