WITH manifest AS ${feature_manifest}
SELECT count(*) AS n_rows,
    count(*) FILTER (target = 1) AS n_defaults,
    n_defaults / nullif(n_rows, 0) AS default_rate,
    (SELECT count(*) FROM manifest WHERE NOT is_categorical)::INT AS n_numeric,
    (SELECT count(*) FROM manifest WHERE is_categorical)::INT AS n_categorical,
    (SELECT count(*) FROM manifest)::INT AS n_features
FROM application_train
