WITH scores AS (
    SELECT 'rating_avg' AS column_name, product_id, rating_avg AS value, 2.5 AS low, 5 AS high FROM review_history
    UNION ALL SELECT 'engagement_rate', product_id, engagement_rate, 0, 1 FROM social_mention_history
    UNION ALL SELECT 'click_share', product_id, click_share, 0, 1 FROM ppc_estimates
    UNION ALL SELECT 'aplus_score', product_id, aplus_score, 0, 1 FROM retail_readiness_scores
    UNION ALL SELECT 'keyword_coverage_pct', product_id, keyword_coverage_pct, 0, 1 FROM retail_readiness_scores
    UNION ALL SELECT 'sov_top_competitors', product_id, sov_top_competitors, 0, 1 FROM keyword_competition_stats
    UNION ALL SELECT 'ppc_intensity_score', product_id, ppc_intensity_score, 0, 1 FROM keyword_competition_stats
)
SELECT column_name, product_id,
    count(*) FILTER (isfinite(value) IS NOT TRUE) AS null_count,
    count(*) FILTER (isfinite(value) AND value < low) AS raised,
    count(*) FILTER (isfinite(value) AND value > high) AS lowered,
    avg(least(greatest(value, low), high)) FILTER (isfinite(value)) AS mean_clipped
FROM scores
WHERE product_id IS NOT NULL
GROUP BY ALL
