SELECT DISTINCT product_id, keyword, date, max_cpc
FROM {{known_clicks}}
JOIN (SELECT product_id, 0.8 * breakeven_cpc AS max_cpc FROM {{unit_economics}}) USING (product_id)
WHERE keyword IS NOT NULL AND cpc_p70 > 0 AND cpc_p70 > max_cpc + 1e-9
