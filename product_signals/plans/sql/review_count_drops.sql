WITH days AS (
    SELECT product_id, date, max(total_reviews) AS total_reviews,
        row_number() OVER (PARTITION BY product_id ORDER BY date) AS position
    FROM review_history
    WHERE product_id IS NOT NULL AND date IS NOT NULL AND total_reviews IS NOT NULL
    GROUP BY product_id, date
)
SELECT days.product_id, days.date, earlier.date AS previous_date, earlier.total_reviews AS previous_count,
    days.total_reviews, later.total_reviews >= earlier.total_reviews AS recovered
FROM days
JOIN days AS earlier ON earlier.product_id = days.product_id AND earlier.position = days.position - 1
LEFT JOIN days AS later ON later.product_id = days.product_id AND later.position = days.position + 1
WHERE days.total_reviews < earlier.total_reviews
