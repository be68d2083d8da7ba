-- A history keeps its last `days` days, and each product's last `depth` dates before those.
WITH retention(table_name, days, depth) AS (
    VALUES ('search_trend_history', 365, 0), ('social_mention_history', 90, 0), ('marketplace_pricing', 7, 0),
        ('review_history', 30, 2), ('ppc_estimates', 14, 1), ('unit_costs', 0, 1), ('marketplace_fees', 0, 1),
        ('retail_readiness_scores', 0, 1), ('keyword_competition_stats', 0, 1)
), aged AS (
    SELECT *, {{cutoff}} - days AS horizon FROM {{dated_rows}} JOIN retention USING (table_name)
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name, product_id, date <= horizon ORDER BY date DESC) AS recency
    FROM aged
)
SELECT table_name,
    CASE WHEN horizon IS NULL OR date > horizon OR (date <= horizon AND product_id IS NOT NULL AND recency <= depth)
        THEN 'active' ELSE 'archive' END AS store,
    coalesce(product_id, 'unknown') AS product_id,
    count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM ranked
GROUP BY ALL
