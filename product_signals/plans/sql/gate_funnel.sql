SELECT category, count(*) AS tracked, count(unit_margin_pre_ads) AS with_margin,
    count(*) FILTER (margin_ok) AS passed_margin, count(*) FILTER (gate_pass) AS passed_gate,
    count(*) FILTER (gate_pass AND readiness_pass) AS ready
FROM {{screened_products}}
GROUP BY category
