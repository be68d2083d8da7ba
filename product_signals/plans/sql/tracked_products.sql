-- The products with a search row in the 30 days ending on the cutoff.
SELECT DISTINCT product_id, {{cutoff}} AS cutoff FROM {{daily_searches}} WHERE date > {{cutoff}} - 30
