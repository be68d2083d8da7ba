-- Listing checks for each row of probes(product_id, cutoff) with an audit up to it.
SELECT product_id, cutoff,
    coalesce(images_count >= 7, false) AS readiness_images_ok,
    coalesce(has_video, false) AS readiness_video_ok,
    keyword_coverage_pct >= 0.9e0 AS readiness_coverage_ok,
    CASE WHEN readiness_coverage_ok IS NOT NULL
        THEN readiness_images_ok AND readiness_video_ok AND readiness_coverage_ok END AS readiness_pass,
    CASE WHEN has_video THEN 0.05e0 ELSE 0 END AS readiness_cvr_uplift_pct
FROM {{state_on_probes}}
WHERE readiness_date IS NOT NULL
