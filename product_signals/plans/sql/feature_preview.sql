SELECT * FROM {{build_features}} ORDER BY product_id LIMIT 5
