WITH examples AS (
    SELECT COLUMNS(* EXCLUDE (product_id, date, profit_positive_30d))::DOUBLE FROM {{features_with_outcomes}}
    -- A row of nulls gives each feature its row even when there are no outcomes.
    UNION ALL BY NAME SELECT NULL AS net_profit_30d
)
SELECT feature, count(value) AS pairs,
    CASE WHEN pairs >= 3 AND count(DISTINCT value) > 1 AND count(DISTINCT net_profit_30d) FILTER (value IS NOT NULL) > 1
        THEN corr(value, net_profit_30d) END AS correlation
FROM examples UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (net_profit_30d))))
GROUP BY feature
