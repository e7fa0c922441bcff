SELECT (row_number() OVER (ORDER BY precision DESC, f1 DESC, step))::INT AS place, threshold, precision, recall, f1
FROM ${threshold_sweep}
WHERE recall >= 0.6e0
