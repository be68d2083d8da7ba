WITH paired AS (
    SELECT run_id, lag(run_id) OVER in_turn AS previous_run_id, date = lag(date) OVER in_turn AS same_date,
        p_profit AS later, lag(p_profit) OVER in_turn AS earlier
    FROM {{checked_predictions}} JOIN {{checked_runs}} USING (run_id, status)
    WHERE status = 'valid'
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY date, run_ts, run_id)
)
SELECT run_id, previous_run_id, count(*) AS pair_count, count(*) FILTER (same_date) AS same_date_pairs,
    avg(abs(later - earlier)) AS mean_abs_shift, max(abs(later - earlier)) AS max_abs_shift,
    count(*) FILTER (earlier < 0.5 AND later >= 0.5) AS turned_up,
    count(*) FILTER (earlier >= 0.5 AND later < 0.5) AS turned_down
FROM paired WHERE previous_run_id IS NOT NULL
GROUP BY ALL
