WITH elements AS (
    SELECT model_version, run_id, product_id, date, unnest(listed) AS element, generate_subscripts(listed, 1) AS place
    FROM (
        SELECT *, CASE WHEN json_valid(shap_top5_json) THEN json_extract(shap_top5_json, '$[*]') END AS listed
        FROM {{checked_predictions}} JOIN {{checked_runs}} USING (run_id, status)
        WHERE status = 'valid'
    )
), members AS (
    -- The last member of a name counts.
    SELECT *, list_reverse(json_keys(element)) AS names, list_reverse(json_extract(element, '$.*')) AS contents,
        contents[list_position(names, 'feature')] AS stated_feature,
        contents[list_position(names, 'value')] AS stated_value
    FROM elements
    WHERE json_type(element) = 'OBJECT'
), reasons AS (
    SELECT model_version, stated_feature ->> '$' AS feature, try_cast(stated_value::VARCHAR AS DOUBLE) AS value,
        row_number() OVER (PARTITION BY run_id, product_id, date ORDER BY abs(value) DESC, place) = 1 AS is_top
    FROM members
    WHERE json_type(stated_feature) = 'VARCHAR' AND json_type(stated_value) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(value)
)
SELECT model_version, feature,
    (sum(count(*) FILTER (is_top)) OVER (PARTITION BY model_version))::BIGINT AS explained_predictions,
    count(*) AS reason_count, count(*) FILTER (value > 0) AS positive_count,
    sum(abs(value)) / explained_predictions AS importance, count(*) FILTER (is_top) AS top_count
FROM reasons
GROUP BY model_version, feature
