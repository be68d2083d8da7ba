WITH stored AS (
    SELECT DISTINCT ON (product_id, marketplace, date) *
    FROM {{known_offers}}
    WHERE marketplace IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), updates AS (
    SELECT DISTINCT ON (product_id, marketplace, date)
        body ->> 'product_id' AS product_id, body ->> 'marketplace' AS marketplace, (body ->> 'date')::DATE AS date,
        (body ->> 'price')::DOUBLE AS price,
        lower(body ->> 'in_stock') IN ('true', 't', 'yes', 'y', 'on', '1') AS in_stock
    FROM {{checked_records}}
    WHERE status = 'valid' AND target_table = 'marketplace_pricing'
    ORDER BY received_at DESC, record_id DESC
)
SELECT product_id, marketplace, date,
    coalesce(updates.price, stored.price) AS price, coalesce(updates.in_stock, stored.in_stock) AS in_stock,
    CASE WHEN stored.date IS NULL THEN 'inserted' WHEN updates.date IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM stored FULL JOIN updates USING (product_id, marketplace, date)
