-- Fee rows with a product and a date, with non-finite numbers as null.
SELECT product_id, date,
    CASE WHEN isfinite(fba_fee) THEN fba_fee END AS fba_fee,
    CASE WHEN isfinite(referral_fee_pct) THEN referral_fee_pct END AS referral_fee_pct
FROM marketplace_fees
WHERE product_id IS NOT NULL AND date IS NOT NULL
