SELECT *, 1.1 * cpc_p50 AS est_p70, 1.25 * cpc_p50 AS est_p90
FROM (SELECT product_id, keyword, date, CASE WHEN isfinite(cpc_p50) THEN cpc_p50 END AS cpc_p50 FROM ppc_estimates)
