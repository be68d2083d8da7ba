SELECT product_id, date,
    coalesce(sum(mentions) FILTER (date < DATE '2024-04-01') OVER (PARTITION BY product_id), 0)::BIGINT AS opening,
    mentions AS increment,
    (sum(mentions) OVER (PARTITION BY product_id ORDER BY date))::BIGINT AS running_total
FROM {{daily_mentions}}
QUALIFY date >= DATE '2024-04-01'
