SELECT keyword, sum(search_volume)::BIGINT AS volume_estimate, (sum(sum(search_volume)) OVER ())::BIGINT AS total_volume
FROM search_trend_history
WHERE keyword IS NOT NULL AND search_volume > 0
GROUP BY keyword
QUALIFY 500 * volume_estimate >= total_volume
