WITH applications AS (SELECT sk_id_curr AS row_no, * FROM application_train),
slots AS (
    SELECT row_no, target, unnest((SELECT list(manifest) FROM ${feature_manifest} AS manifest), recursive := true)
    FROM applications
)
SELECT row_no AS sk_id_curr, target,
    list(number_value ORDER BY position) FILTER (NOT is_categorical) AS numeric_values,
    list(code ORDER BY position) FILTER (is_categorical) AS category_codes
FROM slots
LEFT JOIN ${feature_values} USING (row_no, feature_name)
LEFT JOIN (SELECT feature_name, category AS text_value, code FROM ${category_dictionary})
    USING (feature_name, text_value)
GROUP BY row_no, target
