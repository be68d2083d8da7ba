WITH sets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM {{product_keywords}})
SELECT a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS shared_keywords, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b ON a.keyword = b.keyword AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.size, b.size
HAVING shared_keywords >= 2 AND jaccard >= 0.5
