WITH probes AS (
    SELECT DISTINCT product_id, date AS cutoff FROM profit_labels WHERE product_id IS NOT NULL AND date IS NOT NULL
)
SELECT product_id, cutoff AS date, ppc_date AS cpc_date, keyword, cpc_p70 FROM {{state_on_probes}}
