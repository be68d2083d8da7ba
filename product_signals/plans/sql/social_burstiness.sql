WITH probes AS (SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM social_mention_history)
SELECT product_id, peak_mentions, median_mentions, social_burstiness_90d FROM {{buzz_on_probes}}
