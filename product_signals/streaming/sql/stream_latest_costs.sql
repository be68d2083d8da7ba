SELECT DISTINCT ON (product_id) * FROM {{known_costs}} ORDER BY ALL DESC NULLS LAST
