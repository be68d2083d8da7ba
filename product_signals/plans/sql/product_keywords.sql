-- Each product's distinct keywords.
SELECT DISTINCT product_id, keyword FROM search_trend_history WHERE product_id IS NOT NULL AND keyword != ''
