SELECT product_id, date,
    CASE WHEN isfinite(cogs) AND isfinite(freight) AND isfinite(duties)
        THEN cogs + freight + duties END AS derived_landed,
    coalesce(quoted, derived_landed) AS landed,
    quoted IS NULL AND derived_landed IS NOT NULL AS was_filled
FROM (SELECT *, CASE WHEN isfinite(landed) THEN landed END AS quoted FROM unit_costs)
