WITH scenarios AS (
    SELECT DISTINCT ON (scenario_name) body ->> 'scenario_name' AS scenario_name,
        coalesce(body ->> 'cpc_multiplier', '1')::DOUBLE AS cpc,
        coalesce(body ->> 'cvr_multiplier', '1')::DOUBLE AS cvr,
        coalesce(body ->> 'asp_multiplier', '1')::DOUBLE AS asp,
        coalesce(body ->> 'freight_multiplier', '1')::DOUBLE AS fr,
        coalesce(body ->> 'fx_multiplier', '1')::DOUBLE AS fx
    FROM {{checked_records}}
    WHERE status = 'valid' AND target_table = 'stress_test_configs'
    ORDER BY received_at DESC, record_id DESC
)
SELECT product_id, count(scenario_name) AS scenario_count,
    count(*) FILTER (unit_margin_pre_ads >= 8 - 1e-9 AND mos_cpc_ratio >= 1.15 - 1e-9) AS scenarios_passed,
    min(unit_margin_pre_ads) AS worst_margin, min(mos_cpc_ratio) AS worst_mos_ratio
FROM (SELECT product_id FROM {{current_economics}}) LEFT JOIN {{economics_under_scenarios}} USING (product_id)
GROUP BY product_id
