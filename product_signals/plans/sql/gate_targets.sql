WITH needs AS (
    SELECT *, coalesce(landed, cogs) AS unit_cost,
        CASE WHEN cpc_p70 > 0 THEN greatest(8, 1.15 * cpc_p70 / (0.8 * 0.05)) END
            + fba_fee + returns_cost + promo_drag AS to_cover
    FROM {{current_economics}}
)
SELECT product_id, gate_pass, asp_7d,
    CASE WHEN referral_fee_pct < 1 THEN (unit_cost + to_cover) / (1 - referral_fee_pct) END AS min_price,
    unit_cost,
    CASE WHEN asp_7d * (1 - referral_fee_pct) >= to_cover
        THEN asp_7d * (1 - referral_fee_pct) - to_cover END AS max_unit_cost,
    cpc_p70,
    CASE WHEN unit_margin_pre_ads >= 8 - 1e-9 THEN 0.8 * breakeven_cpc / 1.15 END AS max_cpc_p70
FROM needs
