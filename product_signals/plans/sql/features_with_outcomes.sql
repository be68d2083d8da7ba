WITH probes AS (SELECT product_id, cutoff FROM {{outcomes}})
SELECT product_id, date, * EXCLUDE (product_id, date), net_profit_30d > 0 AS profit_positive_30d
FROM {{features_on_probes}} JOIN (SELECT * RENAME (cutoff AS date) FROM {{outcomes}}) USING (product_id, date)
