SELECT product_id, date, total_reviews, (total_reviews - lead(total_reviews) OVER newest_first)::DOUBLE AS rv_micro
FROM review_history
WHERE product_id IS NOT NULL AND date IS NOT NULL
WINDOW newest_first AS (PARTITION BY product_id ORDER BY date DESC, total_reviews DESC NULLS LAST)
QUALIFY row_number() OVER newest_first = 1
