-- Offers with a product and a date, with non-finite prices as null.
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price)
FROM marketplace_pricing
WHERE product_id IS NOT NULL AND date IS NOT NULL
