SELECT CASE WHEN status = 'unknown_table' THEN 'unknown' ELSE target_table END AS target, status,
    count(*) AS record_count
FROM {{validate_feed}}
GROUP BY ALL
