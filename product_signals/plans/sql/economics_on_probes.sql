-- Unit economics for each row of probes(product_id, cutoff) with a cost row up to it.
WITH prices AS (
    SELECT product_id, cutoff, avg(price) AS asp_7d
    FROM probes JOIN {{known_offers}} USING (product_id)
    WHERE cutoff - date BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT product_id, cutoff, asp_7d, cogs, landed, freight, fba_fee, referral_fee_pct, returns_cost, promo_drag, cpc_p70,
    asp_7d - coalesce(landed, cogs) - fba_fee - referral_fee_pct * asp_7d - returns_cost - promo_drag
        AS unit_margin_pre_ads,
    unit_margin_pre_ads * 0.05 AS breakeven_cpc,
    CASE WHEN cpc_p70 > 0 THEN 0.8 * breakeven_cpc / cpc_p70 END AS mos_cpc_ratio,
    coalesce(unit_margin_pre_ads >= 8 - 1e-9 AND mos_cpc_ratio >= 1.15 - 1e-9, false) AS gate_pass
FROM {{state_on_probes}} LEFT JOIN prices USING (product_id, cutoff)
WHERE cost_date IS NOT NULL
