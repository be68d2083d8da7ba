-- The default cutoff: the latest search date.
SELECT max(date) FROM search_trend_history
