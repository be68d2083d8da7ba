-- The click cost and its changes for each row of probes(product_id, cutoff) with a click-cost row up to it.
WITH in_force AS (
    SELECT DISTINCT ON (product_id, cutoff, days_back) *
    FROM (SELECT *, unnest([0, 7, 14]) AS days_back FROM probes) JOIN {{known_clicks}} USING (product_id)
    WHERE date <= cutoff - days_back
    ORDER BY ALL DESC NULLS LAST
)
SELECT product_id, cutoff,
    max(cpc_p70) FILTER (days_back = 0) AS cpc_now,
    cpc_now - max(cpc_p70) FILTER (days_back = 7) AS cpc_delta_7d,
    cpc_now - max(cpc_p70) FILTER (days_back = 14) AS cpc_delta_14d
FROM in_force
GROUP BY product_id, cutoff
