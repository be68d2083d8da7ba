-- The stores after one load into an empty folder.
SELECT table_name, count(rows.table_name) AS snapshot_rows, count(rows.table_name) AS history_rows,
    count(DISTINCT product_id) AS product_count, max(date) AS latest_date
FROM (SELECT table_name FROM {{declared_fields}} WHERE column_name = 'product_id')
LEFT JOIN (FROM {{dated_rows}} UNION ALL SELECT 'products', product_id, NULL FROM products) AS rows USING (table_name)
GROUP BY table_name
