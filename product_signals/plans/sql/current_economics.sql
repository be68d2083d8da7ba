-- Unit economics and their inputs at the cutoff.
WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM unit_costs)
SELECT * FROM {{economics_on_probes}}
