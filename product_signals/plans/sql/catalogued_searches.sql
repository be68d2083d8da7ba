-- Search rows with a product and a date, with their month, category and brand.
SELECT searches.*, date_trunc('month', date)::DATE AS month_start,
    coalesce(category, 'unknown') AS category, coalesce(brand, 'unknown') AS brand
FROM search_trend_history AS searches LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL AND date IS NOT NULL
