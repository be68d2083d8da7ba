WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM retail_readiness_scores)
SELECT * EXCLUDE (cutoff) FROM {{readiness_on_probes}}
