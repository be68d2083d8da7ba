-- The current economics under each row of scenarios(scenario_name, cpc, cvr, asp, fr, fx).
WITH stressed AS (
    SELECT product_id, scenario_name, cvr, cpc_p70 * cpc AS stressed_cpc,
        asp_7d * asp * (1 - referral_fee_pct) - (coalesce(landed, cogs) + coalesce(freight, 0) * (fr - 1)) * fx
            - fba_fee - returns_cost - promo_drag AS margin
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM {{current_economics}})
)
SELECT product_id, scenario_name, margin AS unit_margin_pre_ads,
    CASE WHEN cvr > 0 THEN margin * 0.05 * cvr END AS breakeven_cpc,
    stressed_cpc,
    CASE WHEN stressed_cpc > 0 THEN 0.8 * breakeven_cpc / stressed_cpc END AS mos_cpc_ratio
FROM stressed
