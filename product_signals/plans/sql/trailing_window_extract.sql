SELECT * FROM search_trend_history WHERE date > {{cutoff}} - 30
