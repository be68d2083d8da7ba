SELECT product_id, competition_date AS observed_date, sov_top_competitors
FROM {{latest_product_state}}
WHERE competition_date IS NOT NULL
