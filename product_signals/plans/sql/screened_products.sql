-- The tracked products with their category, demand, gate flags and listing checks.
SELECT * REPLACE (coalesce(category, 'unknown') AS category)
FROM {{threshold_gate}}
JOIN {{trend_momentum}} USING (product_id)
LEFT JOIN {{listing_readiness}} USING (product_id)
LEFT JOIN products USING (product_id)
