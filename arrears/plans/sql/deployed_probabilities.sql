-- The relation "applications" with the trees' probability. A status that only the trees name counts 0.
WITH scored_rows AS (SELECT row_no FROM applications),
known AS MATERIALIZED ${feature_values},
row_values AS MATERIALIZED (
    SELECT * FROM known
    UNION
    SELECT row_no, named.feature_name, 0, NULL
    FROM (SELECT feature_name FROM ${deployed_nodes} EXCEPT SELECT feature_name FROM known) AS named
    JOIN known ON named.feature_name[:12] = known.feature_name[:12]
    WHERE named.feature_name[:12] IN ('buro_status_', 'prev_status_')
)
SELECT * FROM applications JOIN ${tree_probabilities} USING (row_no)
