-- Each feed record once, with its verdict and its payload as the JSON object "body".
WITH records AS (
    SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS body
    FROM connector_feed
), fields AS (
    SELECT record_id, column_name, body ->> column_name AS text,
        regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)) AS is_number,
        CASE
            WHEN NOT list_contains(json_keys(body), column_name) THEN is_optional
            WHEN text IS NULL THEN is_nullable
            WHEN data_type = 'VARCHAR' THEN json_type(body, column_name) NOT IN ('OBJECT', 'ARRAY')
            WHEN data_type = 'DOUBLE' THEN is_number
            WHEN data_type = 'BIGINT'
                THEN is_number AND try_cast(text AS BIGINT) = try_cast(text AS DECIMAL(38, 18))
            WHEN data_type = 'BOOLEAN'
                THEN lower(text) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0')
            WHEN data_type = 'DATE' THEN len(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text
        END AS fits
    FROM records JOIN {{declared_fields}} ON table_name = target_table
), verdicts AS (
    SELECT record_id, string_agg(column_name, ',' ORDER BY column_name) FILTER (fits IS NOT TRUE) AS failing
    FROM fields
    GROUP BY record_id
)
SELECT records.*,
    CASE WHEN verdicts.record_id IS NULL THEN 'unknown_table' WHEN body IS NULL THEN 'malformed'
        WHEN failing IS NOT NULL THEN 'invalid' ELSE 'valid' END AS status,
    CASE WHEN status = 'invalid' THEN failing END AS bad_fields
FROM records LEFT JOIN verdicts USING (record_id)
