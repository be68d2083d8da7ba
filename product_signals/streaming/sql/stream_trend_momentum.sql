SELECT product_id, {{cutoff}} AS date, * EXCLUDE (product_id, trend_accel_7to3) FROM {{trend_momentum}}
