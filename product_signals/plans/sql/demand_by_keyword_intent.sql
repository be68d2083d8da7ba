WITH keywords AS (
    SELECT DISTINCT ON (keyword) body ->> 'keyword' AS keyword, body ->> 'locale' AS locale, body ->> 'intent' AS intent
    FROM {{checked_records}}
    WHERE status = 'valid' AND target_table = 'keywords'
    ORDER BY received_at DESC, record_id DESC
)
SELECT month_start, coalesce(locale, 'unknown') AS locale, coalesce(intent, 'unknown') AS intent,
    sum(coalesce(search_volume, 0))::BIGINT AS search_volume, count(DISTINCT keyword) AS keyword_count
FROM {{catalogued_searches}} LEFT JOIN keywords USING (keyword)
GROUP BY ALL
