WITH calendar AS (
    SELECT product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM {{daily_mentions}}
    GROUP BY product_id
)
SELECT product_id, date, coalesce(days.mentions, 0) AS mentions, days.mentions IS NULL AS filled
FROM calendar LEFT JOIN {{daily_mentions}} AS days USING (product_id, date)
