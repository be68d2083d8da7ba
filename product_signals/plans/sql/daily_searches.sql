-- Searches per product and observed day.
SELECT product_id, date, sum(coalesce(search_volume, 0))::BIGINT AS search_volume
FROM search_trend_history
WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
