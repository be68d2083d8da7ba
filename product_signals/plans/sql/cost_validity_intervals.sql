WITH days AS (
    SELECT product_id, date, coalesce(landed, cogs) AS unit_cost
    FROM (SELECT DISTINCT ON (product_id, date) * FROM {{known_costs}} ORDER BY ALL DESC NULLS LAST)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
        - row_number() OVER (PARTITION BY product_id, unit_cost ORDER BY date) AS island
    FROM days
)
SELECT product_id, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY product_id ORDER BY min(date)) AS valid_to,
    unit_cost, count(*) AS observed_days
FROM islands
GROUP BY product_id, unit_cost, island
