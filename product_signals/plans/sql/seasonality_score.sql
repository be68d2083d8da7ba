WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM search_trend_history)
SELECT product_id, observed_months, seasonality_score_12m FROM {{demand_on_probes}}
