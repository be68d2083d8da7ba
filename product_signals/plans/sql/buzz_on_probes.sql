-- Social features for each row of probes(product_id, cutoff) with a social row in the 90 days up to it.
WITH recent AS (
    SELECT *, cutoff - date AS age FROM probes JOIN {{known_mentions}} USING (product_id) WHERE age BETWEEN 0 AND 89
), momentum AS (
    SELECT product_id, cutoff,
        sum(mentions) FILTER (age < 30)::BIGINT AS social_sum_30d,
        sum(mentions) FILTER (age < 7)::BIGINT AS social_sum_7d,
        sum(mentions) FILTER (age < 3)::BIGINT AS social_sum_3d,
        (social_sum_3d / 3) / nullif(social_sum_7d / 7, 0) AS social_accel_7to3,
        avg(engagement_rate) FILTER (age < 30) AS social_engagement_avg_30d,
        avg(engagement_rate) FILTER (age < 7) AS social_engagement_avg_7d,
        avg(engagement_rate) FILTER (age < 3) AS social_engagement_avg_3d,
        social_engagement_avg_7d / nullif(social_engagement_avg_30d, 0) AS social_engagement_pct_7_vs_30,
        social_engagement_avg_3d / nullif(social_engagement_avg_7d, 0) AS social_engagement_accel_7to3
    FROM recent
    GROUP BY product_id, cutoff
), days AS (
    SELECT product_id, cutoff, age, sum(mentions)::BIGINT AS day_total,
        sum(sum(mentions)) OVER (PARTITION BY product_id, cutoff ORDER BY age) AS since,
        sum(sum(mentions)) OVER (PARTITION BY product_id, cutoff) AS total
    FROM recent
    GROUP BY product_id, cutoff, age
), shape AS (
    SELECT product_id, cutoff,
        max(day_total) AS peak_mentions,
        median(day_total::DOUBLE) AS median_mentions,
        peak_mentions / nullif(median_mentions, 0) AS social_burstiness_90d,
        min(age) FILTER (total > 0 AND 2 * since >= total)::INTEGER AS half_life_days_back,
        (max(age) - half_life_days_back)::DOUBLE AS social_half_life_90d
    FROM days
    GROUP BY product_id, cutoff
)
SELECT * FROM momentum JOIN shape USING (product_id, cutoff)
