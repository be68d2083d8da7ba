WITH probes AS (SELECT DISTINCT product_id, date AS cutoff FROM {{known_offers}})
SELECT product_id, cutoff AS date, gate_pass, lag(cutoff) OVER by_date AS previous_date
FROM {{economics_on_probes}}
WINDOW by_date AS (PARTITION BY product_id ORDER BY cutoff)
QUALIFY gate_pass != lag(gate_pass) OVER by_date
