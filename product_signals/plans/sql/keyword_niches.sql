WITH RECURSIVE uses AS {{product_keywords}}, reachable(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM search_trend_history WHERE product_id IS NOT NULL
    UNION
    SELECT other.product_id, origin
    FROM reachable JOIN uses USING (product_id) JOIN uses AS other USING (keyword)
    WHERE origin < other.product_id
), niches AS (
    SELECT product_id, min(origin) AS niche_id FROM reachable GROUP BY product_id
)
SELECT product_id, niche_id, count(*) OVER (PARTITION BY niche_id) AS niche_size,
    (sum(sum(coalesce(search_volume, 0))) OVER (PARTITION BY niche_id))::BIGINT AS niche_volume
FROM niches JOIN search_trend_history USING (product_id)
GROUP BY product_id, niche_id
