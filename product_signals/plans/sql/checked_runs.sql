-- The distinct model runs with their status.
WITH counted AS (
    SELECT *, count(*) AS copies,
        run_id IS NULL OR run_ts IS NULL OR data_cutoff_date IS NULL OR model_version IS NULL AS incomplete
    FROM model_runs GROUP BY ALL
)
SELECT *, CASE
    WHEN incomplete THEN 'missing_value'
    WHEN count(*) OVER (PARTITION BY run_id, incomplete) > 1 THEN 'conflict'
    ELSE 'valid' END AS status
FROM counted
