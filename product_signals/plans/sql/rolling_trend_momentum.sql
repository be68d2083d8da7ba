WITH probes AS (SELECT product_id, date AS cutoff FROM {{daily_searches}})
SELECT product_id, cutoff AS date, COLUMNS('trend_(sum|pct|accel)') FROM {{demand_on_probes}}
