SELECT table_name, product_id, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY table_name, product_id ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INTEGER AS missing_days
FROM (SELECT DISTINCT * FROM {{dated_rows}} WHERE product_id IS NOT NULL AND date IS NOT NULL)
WHERE table_name IN ('search_trend_history', 'review_history', 'social_mention_history', 'marketplace_pricing')
QUALIFY missing_days >= 3
