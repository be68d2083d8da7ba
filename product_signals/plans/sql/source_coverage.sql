WITH histories AS (
    SELECT list(table_name ORDER BY table_name) AS names
    FROM {{declared_fields}}
    WHERE column_name = 'date' AND table_name != 'profit_labels'
), found AS (
    SELECT product_id, list(DISTINCT table_name) AS sources, (FROM histories) AS names
    FROM (
        SELECT table_name, product_id FROM {{dated_rows}} WHERE table_name != 'profit_labels'
        UNION ALL SELECT 'products', product_id FROM products
    )
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, list_contains(sources, 'products') AS in_catalog,
    len(list_intersect(names, sources))::INTEGER AS source_count,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(sources, name)], ','), '') AS missing_sources
FROM found
