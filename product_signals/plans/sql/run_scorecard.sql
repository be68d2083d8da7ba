WITH scored AS (
    SELECT * FROM (SELECT *, date AS cutoff FROM {{checked_predictions}} WHERE status = 'valid')
    LEFT JOIN {{outcomes}} USING (product_id, cutoff)
), pairs AS (
    SELECT run_id, avg((sign(gain.p_profit - loss.p_profit) + 1) / 2) AS roc_area
    FROM scored AS gain JOIN scored AS loss USING (run_id)
    WHERE gain.net_profit_30d > 0 AND loss.net_profit_30d <= 0
    GROUP BY run_id
)
SELECT run_id, model_version, data_cutoff_date, count(p_profit) AS predicted, count(net_profit_30d) AS judged,
    avg(pow(p_profit - (net_profit_30d > 0)::INT, 2)) AS brier_score, roc_area,
    avg((net_profit_30d <= net_profit_p50)::INT) AS p50_coverage,
    avg((net_profit_30d <= net_profit_p90)::INT) AS p90_coverage
FROM {{checked_runs}} AS runs LEFT JOIN scored USING (run_id) LEFT JOIN pairs USING (run_id)
WHERE runs.status = 'valid'
GROUP BY ALL
