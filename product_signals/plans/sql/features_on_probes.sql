-- The feature table's row for each row of probes(product_id, cutoff) on which the product is tracked.
SELECT product_id,
    trend_sum_30d, trend_sum_7d, trend_sum_3d, trend_pct_7_vs_30_norm, trend_pct_3_vs_7_norm, trend_accel_7to3,
    trend_slope_90d, seasonality_score_12m,
    rv_30d, rv_7d, rv_3d, rv_accel_7to3, rv_micro,
    social_sum_30d, social_sum_7d, social_sum_3d, social_accel_7to3,
    social_engagement_avg_30d, social_engagement_avg_7d, social_engagement_avg_3d,
    social_engagement_pct_7_vs_30, social_engagement_accel_7to3, social_burstiness_90d, social_half_life_90d,
    asp_7d, unit_margin_pre_ads, breakeven_cpc, economics.cpc_p70, mos_cpc_ratio, cpc_delta_7d, cpc_delta_14d,
    readiness_images_ok, readiness_video_ok, readiness_coverage_ok, readiness_pass, readiness_cvr_uplift_pct,
    sov_top_competitors,
    coalesce(mos_cpc_ratio >= 1 - 1e-9, false) AS p70_within_mos,
    cutoff AS date
FROM {{demand_on_probes}}
LEFT JOIN {{reviews_on_probes}} USING (product_id, cutoff)
LEFT JOIN {{buzz_on_probes}} USING (product_id, cutoff)
LEFT JOIN {{economics_on_probes}} AS economics USING (product_id, cutoff)
LEFT JOIN {{click_changes_on_probes}} USING (product_id, cutoff)
LEFT JOIN {{readiness_on_probes}} USING (product_id, cutoff)
LEFT JOIN (SELECT product_id, cutoff, sov_top_competitors FROM {{state_on_probes}}) USING (product_id, cutoff)
WHERE trend_sum_30d IS NOT NULL
