WITH manifest AS (
    SELECT feature_name, row_number() OVER (ORDER BY feature_name) AS position, count(threshold) = 0 AS is_categorical
    FROM ${deployed_nodes}
    WHERE feature_name IS NOT NULL
    GROUP BY feature_name
),
row_values AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY request_id, record_no) AS row_no, * FROM ${accepted_values}
),
scored_rows AS (SELECT DISTINCT row_no, request_id, record_no FROM row_values),
probabilities AS (
    SELECT request_id, coalesce(record_no, 0) AS record_no, outcome, missing_features, default_probability
    FROM ${request_verdicts}
    LEFT JOIN scored_rows USING (request_id)
    LEFT JOIN ${tree_probabilities} USING (row_no)
)
SELECT * FROM ${service_decisions}
