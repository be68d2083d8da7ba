SELECT product_id, keyword, date, search_volume, cpc_p70, search_volume * click_share * cpc_p70 AS est_spend
FROM search_trend_history JOIN {{known_clicks}} USING (product_id, keyword, date)
