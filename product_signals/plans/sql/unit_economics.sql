SELECT product_id, asp_7d, unit_margin_pre_ads, breakeven_cpc, cpc_p70, mos_cpc_ratio,
    coalesce(mos_cpc_ratio >= 1 - 1e-9, false) AS p70_within_mos
FROM {{current_economics}}
