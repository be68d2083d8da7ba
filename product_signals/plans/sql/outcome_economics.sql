-- Every outcome with its product's economics of that day.
WITH probes AS (SELECT product_id, cutoff FROM {{outcomes}})
SELECT * FROM {{outcomes}} LEFT JOIN {{economics_on_probes}} USING (product_id, cutoff)
