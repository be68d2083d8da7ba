SELECT * FROM {{daily_searches}} FULL JOIN {{daily_mentions}} USING (product_id, date) WHERE date <= {{cutoff}}
