SELECT request_id, record_no::INT AS record_no, field_name,
    CASE
        WHEN value IS NULL OR value::VARCHAR IN ('null', 'NaN') THEN 'null'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type(value) = 'ARRAY' THEN 'list'
        WHEN json_type(value) = 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS value_kind,
    CASE WHEN value_kind = 'number' THEN value::VARCHAR::DOUBLE END AS number_value,
    CASE WHEN value_kind IN ('string', 'boolean') THEN value ->> '$' END AS text_value
FROM (
    SELECT request_id, record_no,
        unnest(json_keys(record)) AS field_name,
        unnest(json_extract(record, '$.*')) AS value,
        generate_subscripts(json_keys(record), 1) AS field_no
    FROM (
        SELECT request_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM ${request_bodies}
    )
)
QUALIFY field_no = max(field_no) OVER (PARTITION BY request_id, record_no, field_name)
