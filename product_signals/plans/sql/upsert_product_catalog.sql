WITH updates AS (
    SELECT DISTINCT ON (product_id)
        body ->> 'product_id' AS product_id, body ->> 'asin' AS asin, body ->> 'brand' AS brand,
        body ->> 'title' AS title, body ->> 'category' AS category,
        (body ->> 'first_instock_date')::DATE AS first_instock_date
    FROM {{checked_records}}
    WHERE status = 'valid' AND target_table = 'products'
    ORDER BY received_at DESC, record_id DESC
), changes AS (
    FROM updates EXCEPT FROM products
)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM products) THEN 'updated' ELSE 'inserted' END AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM products ANTI JOIN changes USING (product_id)
