WITH probes AS {{tracked_products}}
SELECT product_id, COLUMNS('trend_(sum|pct|accel)') FROM {{demand_on_probes}}
