-- Mentions per product and observed day.
SELECT product_id, date, sum(mentions)::BIGINT AS mentions FROM {{known_mentions}} GROUP BY ALL
