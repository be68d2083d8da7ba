SELECT *, net_profit_30d > 0 AS profit_positive_30d
FROM (
    SELECT * REPLACE (CASE WHEN isfinite(net_profit_30d) THEN net_profit_30d END AS net_profit_30d)
    FROM profit_labels
)
