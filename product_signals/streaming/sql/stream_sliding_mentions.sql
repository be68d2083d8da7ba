SELECT product_id, window_end, sum(mentions)::BIGINT AS mentions, avg(engagement_rate) AS engagement_avg
FROM (SELECT *, date + unnest(range(7))::INTEGER AS window_end FROM {{known_mentions}})
GROUP BY ALL
