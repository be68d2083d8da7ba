-- Competition rows with a product and a date, with non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(sov_top_competitors) THEN sov_top_competitors END AS sov_top_competitors,
    CASE WHEN isfinite(top10_competitor_reviews_avg) THEN top10_competitor_reviews_avg END
        AS top10_competitor_reviews_avg,
    CASE WHEN isfinite(ppc_intensity_score) THEN ppc_intensity_score END AS ppc_intensity_score)
FROM keyword_competition_stats
WHERE product_id IS NOT NULL AND date IS NOT NULL
