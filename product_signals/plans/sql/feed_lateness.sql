WITH dated AS (
    SELECT target_table, epoch_us(received_at) AS received, try_cast(body ->> 'date' AS DATE) AS date
    FROM {{checked_records}}
    WHERE status = 'valid' AND target_table NOT IN ('products', 'keywords', 'stress_test_configs')
), measured AS (
    SELECT target_table, (make_timestamp(received)::DATE - date)::INT AS delay,
        max(date) OVER (
            PARTITION BY target_table ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - date AS behind
    FROM dated WHERE date IS NOT NULL
)
SELECT target_table, count(*) AS record_count, quantile_disc(delay, 0.5) AS delay_p50,
    quantile_disc(delay, 0.9) AS delay_p90, quantile_disc(delay, 0.99) AS delay_p99, max(delay) AS max_delay,
    count(*) FILTER (behind > 0) AS out_of_order, greatest(max(behind), 0)::INT AS max_days_behind
FROM measured GROUP BY ALL
