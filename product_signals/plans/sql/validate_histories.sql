WITH all_rows AS (
    SELECT 'search_trend_history' AS table_name, to_json(t) AS body FROM search_trend_history AS t
    UNION ALL SELECT 'review_history', to_json(t) FROM review_history AS t
    UNION ALL SELECT 'social_mention_history', to_json(t) FROM social_mention_history AS t
    UNION ALL SELECT 'marketplace_pricing', to_json(t) FROM marketplace_pricing AS t
    UNION ALL SELECT 'unit_costs', to_json(t) FROM unit_costs AS t
    UNION ALL SELECT 'marketplace_fees', to_json(t) FROM marketplace_fees AS t
    UNION ALL SELECT 'ppc_estimates', to_json(t) FROM ppc_estimates AS t
    UNION ALL SELECT 'retail_readiness_scores', to_json(t) FROM retail_readiness_scores AS t
    UNION ALL SELECT 'keyword_competition_stats', to_json(t) FROM keyword_competition_stats AS t
    UNION ALL SELECT 'profit_labels', to_json(t) FROM profit_labels AS t
    UNION ALL SELECT 'products', to_json(t) FROM products AS t
), verdicts AS (
    SELECT table_name, body, copies, coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (
        (body ->> column_name) IS NULL
            OR (data_type = 'DOUBLE' AND NOT isfinite(try_cast(body ->> column_name AS DOUBLE)))
    ), '') AS missing_columns
    FROM (SELECT *, count(*) AS copies FROM all_rows GROUP BY ALL) JOIN {{declared_fields}} USING (table_name)
    WHERE NOT is_nullable
    GROUP BY table_name, body, copies
)
SELECT table_name, missing_columns, missing_columns = '' AS valid, sum(copies)::BIGINT AS row_count
FROM verdicts
GROUP BY ALL
