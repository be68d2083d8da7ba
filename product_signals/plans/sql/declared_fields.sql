-- Every field of the feed's thirteen targets. A nullable field may be null, and an optional one may be absent.
WITH stored AS (
    SELECT table_name, column_name, data_type, ordinal_position AS position
    FROM information_schema.columns
    WHERE table_name IN (
        'search_trend_history', 'review_history', 'social_mention_history', 'marketplace_pricing', 'unit_costs',
        'marketplace_fees', 'ppc_estimates', 'retail_readiness_scores', 'keyword_competition_stats', 'profit_labels',
        'products')
    UNION ALL SELECT 'keywords', unnest(['keyword', 'locale', 'marketplace', 'intent']), 'VARCHAR', NULL
    UNION ALL SELECT 'stress_test_configs', 'scenario_name', 'VARCHAR', NULL
    UNION ALL SELECT 'stress_test_configs',
        unnest(['cpc', 'cvr', 'asp', 'freight', 'fx']) || '_multiplier', 'DOUBLE', NULL
), described AS (
    SELECT *, column_name = 'landed'
        OR (table_name IN ('products', 'keywords') AND column_name NOT IN ('product_id', 'keyword')) AS is_extra
    FROM stored
)
SELECT * EXCLUDE (is_extra),
    is_extra OR (table_name = 'profit_labels' AND column_name != 'product_id') AS is_nullable,
    is_extra OR column_name LIKE '%multiplier' AS is_optional
FROM described
