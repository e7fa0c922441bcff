WITH status_rows AS (SELECT sk_id_curr, credit_active AS status FROM bureau)
SELECT sk_id_curr, status, 'buro_status_' || status || '_count' AS feature_name, n
FROM ${status_cells}
