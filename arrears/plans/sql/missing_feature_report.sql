WITH manifest AS ${feature_manifest},
verdicts AS ${request_verdicts},
empty AS (SELECT feature_name AS name FROM ${accepted_values} WHERE coalesce(value_kind, 'null') = 'null')
SELECT feature_name,
    (SELECT count(*) FROM verdicts WHERE feature_name IN missing_features) AS n_requests_lacking,
    (SELECT count(*) FROM verdicts WHERE outcome = 'bad_value' AND feature_name IN garbled) AS n_requests_bad,
    (SELECT count(*) FROM empty WHERE name = feature_name) AS n_records_empty
FROM manifest
