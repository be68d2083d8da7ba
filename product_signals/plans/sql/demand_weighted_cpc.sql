WITH daily_costs AS (
    SELECT DISTINCT ON (product_id, keyword, date) * FROM {{known_clicks}} ORDER BY ALL DESC NULLS LAST
), searches AS (
    SELECT * FROM search_trend_history WHERE COLUMNS(*) IS NOT NULL AND search_volume > 0
)
SELECT product_id, date_trunc('month', date)::DATE AS month_start,
    sum(search_volume)::BIGINT AS search_volume,
    coalesce(sum(search_volume) FILTER (cpc_p70 > 0), 0)::BIGINT AS priced_volume,
    sum(search_volume * cpc_p70) FILTER (cpc_p70 > 0) / nullif(priced_volume, 0) AS weighted_cpc
FROM searches ASOF LEFT JOIN daily_costs USING (product_id, keyword, date)
GROUP BY product_id, month_start
