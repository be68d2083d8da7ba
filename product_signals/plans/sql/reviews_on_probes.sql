-- Review features for each row of probes(product_id, cutoff) with a review row up to it.
WITH counts AS (
    SELECT product_id, cutoff,
        list(total_reviews ORDER BY date, total_reviews NULLS FIRST) AS ever,
        list(total_reviews ORDER BY date, total_reviews NULLS FIRST) FILTER (cutoff - date < 30) AS last_30,
        list(total_reviews ORDER BY date, total_reviews NULLS FIRST) FILTER (cutoff - date < 7) AS last_7,
        list(total_reviews ORDER BY date, total_reviews NULLS FIRST) FILTER (cutoff - date < 3) AS last_3
    FROM probes JOIN review_history USING (product_id)
    WHERE date <= cutoff
    GROUP BY ALL
)
SELECT product_id, cutoff,
    (last_30[-1] - last_30[1]) / greatest(1, len(last_30) - 1) AS rv_30d,
    (last_7[-1] - last_7[1]) / greatest(1, len(last_7) - 1) AS rv_7d,
    (last_3[-1] - last_3[1]) / greatest(1, len(last_3) - 1) AS rv_3d,
    rv_3d / nullif(rv_7d, 0) AS rv_accel_7to3,
    (ever[-1] - ever[-2])::DOUBLE AS rv_micro
FROM counts
