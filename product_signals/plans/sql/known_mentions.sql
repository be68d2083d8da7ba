-- Social rows with a product and a date, with the channels added up.
SELECT product_id, date,
    coalesce(tiktok_mentions, 0) + coalesce(ig_mentions, 0) + coalesce(yt_mentions, 0) + coalesce(reddit_mentions, 0)
        AS mentions,
    CASE WHEN isfinite(engagement_rate) THEN engagement_rate END AS engagement_rate
FROM social_mention_history
WHERE product_id IS NOT NULL AND date IS NOT NULL
