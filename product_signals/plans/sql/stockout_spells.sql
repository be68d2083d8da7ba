WITH days AS (
    SELECT product_id, marketplace, date, bool_or(in_stock) AS available
    FROM {{known_offers}}
    WHERE marketplace IS NOT NULL AND in_stock IS NOT NULL
    GROUP BY ALL
), out_of_stock AS (
    SELECT *,
        min(date) FILTER (available) OVER (PARTITION BY product_id, marketplace ORDER BY date DESC) AS restocked_on
    FROM days
    QUALIFY NOT available
)
SELECT product_id, marketplace, min(date) AS start_date, max(date) AS end_date, count(*) AS observed_days, restocked_on
FROM out_of_stock
GROUP BY ALL
