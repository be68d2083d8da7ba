-- Listing audits with a product and a date, with non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(aplus_score) THEN aplus_score END AS aplus_score,
    CASE WHEN isfinite(keyword_coverage_pct) THEN keyword_coverage_pct END AS keyword_coverage_pct)
FROM retail_readiness_scores
WHERE product_id IS NOT NULL AND date IS NOT NULL
