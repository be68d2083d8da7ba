-- The latest whole row of each state history for each row of probes(product_id, cutoff).
WITH cost AS (
    SELECT DISTINCT ON (product_id, cutoff) * RENAME (date AS cost_date)
    FROM probes JOIN {{known_costs}} USING (product_id) WHERE date <= cutoff ORDER BY ALL DESC NULLS LAST
), fee AS (
    SELECT DISTINCT ON (product_id, cutoff) * RENAME (date AS fee_date)
    FROM probes JOIN {{known_fees}} USING (product_id) WHERE date <= cutoff ORDER BY ALL DESC NULLS LAST
), click AS (
    SELECT DISTINCT ON (product_id, cutoff) * RENAME (date AS ppc_date)
    FROM probes JOIN {{known_clicks}} USING (product_id) WHERE date <= cutoff ORDER BY ALL DESC NULLS LAST
), audit AS (
    SELECT DISTINCT ON (product_id, cutoff) * RENAME (date AS readiness_date)
    FROM probes JOIN {{known_audits}} USING (product_id) WHERE date <= cutoff ORDER BY ALL DESC NULLS LAST
), rivals AS (
    SELECT DISTINCT ON (product_id, cutoff) * RENAME (date AS competition_date)
    FROM probes JOIN {{known_rivals}} USING (product_id) WHERE date <= cutoff ORDER BY ALL DESC NULLS LAST
)
SELECT *
FROM probes
LEFT JOIN cost USING (product_id, cutoff)
LEFT JOIN fee USING (product_id, cutoff)
LEFT JOIN click USING (product_id, cutoff)
LEFT JOIN audit USING (product_id, cutoff)
LEFT JOIN rivals USING (product_id, cutoff)
