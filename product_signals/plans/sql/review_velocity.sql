WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM review_history)
SELECT * EXCLUDE (cutoff) FROM {{reviews_on_probes}}
