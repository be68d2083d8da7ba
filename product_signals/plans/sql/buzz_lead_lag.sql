SELECT buzz.product_id, lag_days, count(*) AS pairs,
    CASE WHEN count(DISTINCT mentions) > 1 AND count(DISTINCT search_volume) > 1
        THEN corr(mentions, search_volume) END AS correlation
FROM (SELECT *, unnest(range(8))::INTEGER AS lag_days FROM {{daily_mentions}}) AS buzz
JOIN {{daily_searches}} AS demand ON demand.product_id = buzz.product_id AND demand.date = buzz.date + lag_days
GROUP BY buzz.product_id, lag_days
HAVING count(*) >= 3
