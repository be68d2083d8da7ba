-- The product and date of every row of the ten dated tables.
SELECT 'search_trend_history' AS table_name, product_id, date FROM search_trend_history
UNION ALL SELECT 'review_history', product_id, date FROM review_history
UNION ALL SELECT 'social_mention_history', product_id, date FROM social_mention_history
UNION ALL SELECT 'marketplace_pricing', product_id, date FROM marketplace_pricing
UNION ALL SELECT 'unit_costs', product_id, date FROM unit_costs
UNION ALL SELECT 'marketplace_fees', product_id, date FROM marketplace_fees
UNION ALL SELECT 'ppc_estimates', product_id, date FROM ppc_estimates
UNION ALL SELECT 'retail_readiness_scores', product_id, date FROM retail_readiness_scores
UNION ALL SELECT 'keyword_competition_stats', product_id, date FROM keyword_competition_stats
UNION ALL SELECT 'profit_labels', product_id, date FROM profit_labels
