-- Clicks and spend per ad slot and ad in both logs: DuckDB statement over the input tables registered as views.
WITH ad AS (
    SELECT 0 AS is_new, string_split(line, chr(9)) AS f FROM ad_log_old
    UNION ALL
    SELECT 1, string_split(line, chr(9)) FROM ad_log_new
),
priced AS (
    SELECT is_new, f[3] AS slot, f[5] AS ad_id, CASE WHEN regexp_full_match(f[18], '-?[0-9]{1,12}(\.[0-9]{1,4})?') THEN f[18]::DECIMAL(16, 4) END AS cost
    FROM ad WHERE len(f) >= 18
)
SELECT slot, ad_id, sum(1 - is_new)::BIGINT AS old_clicks, sum(is_new)::BIGINT AS new_clicks,
       coalesce(sum(cost) FILTER (is_new = 0), 0)::DECIMAL(38, 4) AS old_spend,
       coalesce(sum(cost) FILTER (is_new = 1), 0)::DECIMAL(38, 4) AS new_spend,
       new_spend - old_spend AS spend_diff, count(*) FILTER (cost IS NULL) AS unpriced_clicks
FROM priced GROUP BY slot, ad_id
