-- Cost rows with a product and a date, with non-finite numbers as null.
SELECT product_id, date,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (product_id, date))) THEN COLUMNS(* EXCLUDE (product_id, date)) END
FROM unit_costs
WHERE product_id IS NOT NULL AND date IS NOT NULL
