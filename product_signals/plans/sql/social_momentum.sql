WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM social_mention_history)
SELECT product_id, COLUMNS('social_(sum|accel|engagement)') FROM {{buzz_on_probes}} WHERE social_sum_30d IS NOT NULL
