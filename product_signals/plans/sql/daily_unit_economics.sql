WITH probes AS (SELECT DISTINCT product_id, date AS cutoff FROM {{known_offers}})
SELECT product_id, cutoff AS date, asp_7d, unit_margin_pre_ads, cpc_p70, mos_cpc_ratio FROM {{economics_on_probes}}
