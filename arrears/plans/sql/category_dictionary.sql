SELECT feature_name, category,
    (row_number() OVER (PARTITION BY feature_name ORDER BY category) - 1)::INT AS code,
    count(*) AS n_rows
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM application_train) ON COLUMNS(*) INTO NAME feature_name VALUE category)
WHERE feature_name IN (
    SELECT column_name FROM information_schema.columns WHERE table_name = 'application_train' AND data_type = 'VARCHAR'
)
GROUP BY feature_name, category
