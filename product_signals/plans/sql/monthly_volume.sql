SELECT product_id, date_trunc('month', date)::DATE AS month_start,
    sum(search_volume)::BIGINT AS search_volume, count(*) AS observed_days
FROM {{daily_searches}}
WHERE date > {{cutoff}} - 365
GROUP BY ALL
