-- The latest search date and every seventh day before it.
SELECT unnest(generate_series(max(date), min(date), INTERVAL '-7 days'))::DATE AS cutoff FROM main.search_trend_history
