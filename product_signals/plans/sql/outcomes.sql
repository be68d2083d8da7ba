-- The greatest known profit per product and date.
SELECT product_id, date AS cutoff, max(net_profit_30d) AS net_profit_30d
FROM profit_labels
WHERE product_id IS NOT NULL AND date IS NOT NULL AND isfinite(net_profit_30d)
GROUP BY ALL
