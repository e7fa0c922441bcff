SELECT file_name, column_name,
    CASE count(text_value)
        WHEN 0 THEN 'double'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_boolean) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(text_value) AS n_present,
    any_value(n_records) - count(text_value) AS n_missing
FROM (SELECT *, count(DISTINCT line_id) OVER (PARTITION BY file_name) AS n_records FROM ${csv_cells})
GROUP BY file_name, column_name
