WITH manifest AS ${feature_manifest}
SELECT request_id, record_no,
    list(number_value ORDER BY position) FILTER (NOT is_categorical) AS numeric_values,
    list(text_value ORDER BY position) FILTER (is_categorical) AS categorical_values
FROM ${accepted_values}
GROUP BY request_id, record_no
