-- Search features for each row of probes(product_id, cutoff) with a search in the year up to it.
WITH days AS (
    SELECT *, cutoff - date AS age FROM probes JOIN {{daily_searches}} USING (product_id) WHERE age BETWEEN 0 AND 364
), recent AS (
    SELECT product_id, cutoff,
        sum(search_volume) FILTER (age < 30)::BIGINT AS trend_sum_30d,
        sum(search_volume) FILTER (age < 7)::BIGINT AS trend_sum_7d,
        sum(search_volume) FILTER (age < 3)::BIGINT AS trend_sum_3d,
        (trend_sum_7d / 7) / nullif(trend_sum_30d / 30, 0) AS trend_pct_7_vs_30_norm,
        (trend_sum_3d / 3) / nullif(trend_sum_7d / 7, 0) AS trend_pct_3_vs_7_norm,
        trend_pct_3_vs_7_norm / nullif(trend_pct_7_vs_30_norm, 0) AS trend_accel_7to3,
        count(*) FILTER (age < 90) AS observed_days,
        CASE WHEN observed_days > 1 THEN regr_slope(search_volume, -age) FILTER (age < 90) END AS trend_slope_90d
    FROM days
    GROUP BY product_id, cutoff
), seasons AS (
    SELECT product_id, cutoff, count(*) AS observed_months,
        CASE WHEN count(*) >= 3 THEN max(volume) / nullif(median(volume), 0) END AS seasonality_score_12m
    FROM (
        SELECT product_id, cutoff, date_trunc('month', date), sum(search_volume)::DOUBLE AS volume
        FROM days
        GROUP BY ALL
    )
    GROUP BY product_id, cutoff
)
SELECT * FROM recent JOIN seasons USING (product_id, cutoff)
