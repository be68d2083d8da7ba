WITH offers AS (
    SELECT *, avg(price) OVER (PARTITION BY product_id, marketplace) AS marketplace_price
    FROM {{known_offers}}
    WHERE price IS NOT NULL AND {{cutoff}} - date BETWEEN 0 AND 6
)
SELECT product_id, avg(price) AS asp_7d, count(DISTINCT marketplace) AS marketplace_count,
    min(marketplace_price) FILTER (marketplace IS NOT NULL) AS low_price,
    max(marketplace_price) FILTER (marketplace IS NOT NULL) AS high_price,
    count(*) FILTER (in_stock) / count(*) AS in_stock_share
FROM offers
GROUP BY product_id
