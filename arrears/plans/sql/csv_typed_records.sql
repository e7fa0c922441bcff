-- Every sound record with one map from column name to value for each type.
SELECT line_id, file_name,
    map_from_entries(list((column_name, as_bigint))) AS integers,
    map_from_entries(list((column_name, as_double))) AS numbers,
    map_from_entries(list((column_name, as_boolean))) AS booleans,
    map_from_entries(list((column_name, text_value))) AS texts
FROM ${csv_cells}
GROUP BY line_id, file_name
