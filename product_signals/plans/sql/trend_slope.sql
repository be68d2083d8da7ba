WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM search_trend_history)
SELECT product_id, observed_days, trend_slope_90d FROM {{demand_on_probes}} WHERE observed_days > 0
