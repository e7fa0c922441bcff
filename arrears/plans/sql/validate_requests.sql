WITH manifest AS ${feature_manifest}
SELECT request_id, outcome,
    CASE outcome WHEN 'ok' THEN 200 WHEN 'missing_features' THEN 400 ELSE 500 END AS status_code,
    n_records, missing_features
FROM ${request_verdicts}
