-- Every request judged against the relation "manifest".
WITH sent AS (
    SELECT request_id, field_name AS feature_name, bool_or(value_kind NOT IN ('number', 'null')) AS has_other
    FROM ${parse_request_records}
    GROUP BY ALL
),
slots AS (
    SELECT request_id, received_at, len(records)::INT AS n_records,
        unnest((SELECT list(manifest) FROM manifest), recursive := true)
    FROM ${request_bodies}
),
checked AS (
    SELECT request_id, received_at, n_records,
        list(feature_name ORDER BY position) FILTER (has_other IS NULL AND n_records IS NOT NULL) AS lacking,
        list(feature_name ORDER BY position) FILTER (has_other AND NOT is_categorical) AS garbled
    FROM slots LEFT JOIN sent USING (request_id, feature_name)
    GROUP BY ALL
)
SELECT request_id, received_at, n_records, garbled, coalesce(lacking, []) AS missing_features,
    CASE
        WHEN n_records IS NULL THEN 'malformed'
        WHEN lacking IS NOT NULL THEN 'missing_features'
        WHEN garbled IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS outcome
FROM checked
