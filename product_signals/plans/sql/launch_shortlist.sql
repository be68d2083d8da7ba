SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY trend_sum_30d DESC, product_id))::INTEGER AS shortlist_rank,
    product_id, trend_sum_30d, unit_margin_pre_ads, mos_cpc_ratio
FROM {{screened_products}}
WHERE gate_pass AND readiness_pass
QUALIFY shortlist_rank <= 10
