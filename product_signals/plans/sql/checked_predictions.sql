-- The distinct predictions with their status.
WITH finite AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(p_profit) THEN p_profit END AS p_profit,
        CASE WHEN isfinite(net_profit_p50) THEN net_profit_p50 END AS net_profit_p50,
        CASE WHEN isfinite(net_profit_p90) THEN net_profit_p90 END AS net_profit_p90
    )
    FROM predictions
), judged AS (
    SELECT *, CASE
        WHEN run_id IS NULL OR product_id IS NULL OR date IS NULL OR p_profit IS NULL THEN 'missing_value'
        WHEN p_profit < 0 OR p_profit > 1 OR net_profit_p50 > net_profit_p90 THEN 'out_of_range'
        WHEN run_id NOT IN (SELECT run_id FROM {{checked_runs}} WHERE status = 'valid') THEN 'no_valid_run'
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM finite GROUP BY ALL)
)
SELECT *, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN count(*) OVER (PARTITION BY run_id, product_id, date, fault) > 1 THEN 'conflict'
    ELSE 'valid' END AS status
FROM judged
