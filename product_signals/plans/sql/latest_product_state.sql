WITH probes AS (
    SELECT product_id, {{cutoff}} AS cutoff
    FROM (
        SELECT product_id FROM unit_costs
        UNION SELECT product_id FROM marketplace_fees
        UNION SELECT product_id FROM ppc_estimates
        UNION SELECT product_id FROM retail_readiness_scores
        UNION SELECT product_id FROM keyword_competition_stats
    )
)
SELECT * EXCLUDE (cutoff)
FROM {{state_on_probes}}
WHERE coalesce(cost_date, fee_date, ppc_date, readiness_date, competition_date) IS NOT NULL
