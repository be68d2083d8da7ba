SELECT product_id, date, coalesce(days.search_volume, 0) AS search_volume, days.search_volume IS NULL AS filled
FROM (SELECT product_id, {{cutoff}} - unnest(range(120))::INTEGER AS date FROM products)
LEFT JOIN {{daily_searches}} AS days USING (product_id, date)
WHERE date IS NOT NULL
