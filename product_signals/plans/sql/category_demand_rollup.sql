WITH levels AS (
    SELECT *, 'brand' AS level FROM {{catalogued_searches}}
    UNION ALL SELECT * REPLACE ('(all)' AS brand), 'category' FROM {{catalogued_searches}}
    UNION ALL SELECT * REPLACE ('(all)' AS category, '(all)' AS brand), 'total' FROM {{catalogued_searches}}
)
SELECT month_start, level, category, brand,
    sum(coalesce(search_volume, 0))::BIGINT AS search_volume, count(DISTINCT product_id) AS product_count
FROM levels
GROUP BY ALL
