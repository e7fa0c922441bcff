-- Every cell of a sound record, as text and as each type that it fits.
SELECT *,
    CASE WHEN regexp_full_match(text_value, '[+-]?[0-9]+') THEN try_cast(text_value AS BIGINT) END AS as_bigint,
    CASE WHEN regexp_full_match(text_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(text_value AS DOUBLE) END AS as_double,
    CASE lower(text_value) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean
FROM (
    SELECT line_id, file_name, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS text_value
    FROM ${csv_records}
)
