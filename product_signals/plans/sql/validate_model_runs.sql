WITH checked AS (
    SELECT 'model_runs' AS table_name, run_id AS given_id, status, copies FROM {{checked_runs}}
    UNION ALL
    SELECT 'predictions', run_id, status, copies FROM {{checked_predictions}}
)
SELECT table_name, coalesce(given_id, 'unknown') AS run_id, status,
    count(*) AS distinct_rows, sum(copies)::BIGINT AS source_rows
FROM checked GROUP BY ALL
