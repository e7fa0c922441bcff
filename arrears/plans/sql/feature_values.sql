-- The features of the relation "applications", as one row per "row_no" and feature that has a value.
WITH features AS MATERIALIZED ${applicant_features},
cells AS (
    UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no, buro_status_counts, prev_status_counts))::VARCHAR FROM features)
    ON COLUMNS(* EXCLUDE row_no) INTO NAME feature_name VALUE text_value
)
SELECT row_no, feature_name, nullif(try_cast(text_value AS DOUBLE), 'NaN') AS number_value, text_value FROM cells
UNION ALL
SELECT row_no, 'buro_status_' || status || '_count', n, NULL
FROM (SELECT row_no, unnest(buro_status_counts, recursive := true) FROM features)
UNION ALL
SELECT row_no, 'prev_status_' || status || '_count', n, NULL
FROM (SELECT row_no, unnest(prev_status_counts, recursive := true) FROM features)
