-- Click-cost rows with a product and a date, with non-finite numbers as null.
SELECT product_id, date, keyword, CASE WHEN isfinite(COLUMNS('cpc_|click_share')) THEN COLUMNS('cpc_|click_share') END
FROM ppc_estimates
WHERE product_id IS NOT NULL AND date IS NOT NULL
