WITH probes AS {{tracked_products}}
SELECT * FROM {{features_on_probes}}
