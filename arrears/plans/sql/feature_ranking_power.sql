WITH applications AS (SELECT sk_id_curr AS row_no, * FROM application_train),
scores AS (
    SELECT feature_name AS scope, target AS label, round(number_value, 6) AS score
    FROM ${feature_values} JOIN applications USING (row_no)
    WHERE number_value IS NOT NULL
)
SELECT feature_name, coalesce(n_rows, 0) AS n_present, coalesce(n_positive, 0) AS n_defaults, roc_auc
FROM ${feature_manifest} LEFT JOIN ${rank_quality} ON scope = feature_name
WHERE NOT is_categorical
