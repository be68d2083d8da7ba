SELECT product_id, unit_margin_pre_ads, mos_cpc_ratio,
    coalesce(unit_margin_pre_ads >= 8 - 1e-9, false) AS margin_ok,
    coalesce(mos_cpc_ratio >= 1.15 - 1e-9, false) AS mos_ok,
    margin_ok AND mos_ok AS gate_pass
FROM {{tracked_products}} LEFT JOIN {{unit_economics}} USING (product_id)
