WITH examples AS {{outcome_economics}}, grid AS (
    SELECT *, unnest([85, 100, 115, 130, 145]) AS min_ratio_pct FROM (SELECT unnest([0, 4, 8, 12, 16]) AS min_margin)
)
SELECT min_margin, min_ratio_pct, count(product_id) AS selected, count(*) FILTER (net_profit_30d > 0) AS profitable,
    profitable / nullif(selected, 0) AS gate_precision,
    profitable / (SELECT nullif(count(*), 0) FROM examples WHERE net_profit_30d > 0) AS gate_recall
FROM grid LEFT JOIN examples ON unit_margin_pre_ads >= min_margin - 1e-9 AND mos_cpc_ratio >= min_ratio_pct / 100 - 1e-9
GROUP BY min_margin, min_ratio_pct
