WITH probes AS (SELECT DISTINCT product_id, DATE '2024-11-30' AS cutoff FROM search_trend_history)
SELECT * FROM {{features_on_probes}}
