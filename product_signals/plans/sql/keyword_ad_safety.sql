WITH latest AS (
    SELECT DISTINCT ON (product_id, keyword) *
    FROM {{known_clicks}}
    WHERE keyword IS NOT NULL AND date <= {{cutoff}}
    ORDER BY ALL DESC NULLS LAST
)
SELECT product_id, keyword, date AS cpc_date, cpc_p70, 0.8 * breakeven_cpc AS max_cpc,
    CASE WHEN cpc_p70 > 0 THEN max_cpc / cpc_p70 END AS mos_cpc_ratio,
    coalesce(mos_cpc_ratio >= 1 - 1e-9, false) AS within_mos
FROM latest LEFT JOIN (SELECT product_id, breakeven_cpc FROM {{current_economics}}) USING (product_id)
