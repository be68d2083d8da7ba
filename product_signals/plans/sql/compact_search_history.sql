SELECT product_id, keyword, date, max(search_volume) AS search_volume, count(*) AS source_rows
FROM search_trend_history
WHERE product_id IS NOT NULL AND keyword IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
