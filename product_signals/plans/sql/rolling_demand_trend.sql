WITH probes AS (SELECT product_id, date AS cutoff FROM {{daily_searches}})
SELECT product_id, cutoff AS date, observed_days, trend_slope_90d, observed_months, seasonality_score_12m
FROM {{demand_on_probes}}
