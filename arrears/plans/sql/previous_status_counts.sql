WITH status_rows AS (SELECT sk_id_curr, name_contract_status AS status FROM previous_application)
SELECT sk_id_curr, status, 'prev_status_' || status || '_count' AS feature_name, n
FROM ${status_cells}
