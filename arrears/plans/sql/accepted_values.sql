-- One row per accepted record and feature of the relation "manifest"; only a string counts as text.
SELECT request_id, record_no::INT AS record_no, feature_name, position, is_categorical, value_kind, number_value,
    CASE WHEN value_kind = 'string' THEN text_value END AS text_value
FROM (
    SELECT *, unnest((SELECT list(manifest) FROM manifest), recursive := true)
    FROM (SELECT request_id, unnest(range(1, n_records + 1)) AS record_no FROM ${request_verdicts} WHERE outcome = 'ok')
)
LEFT JOIN (SELECT *, field_name AS feature_name FROM ${parse_request_records})
    USING (request_id, record_no, feature_name)
