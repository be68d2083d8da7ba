WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM ppc_estimates)
SELECT * EXCLUDE (cutoff) FROM {{click_changes_on_probes}}
