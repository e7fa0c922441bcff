-- The relation "applications" with its derived columns and history profiles.
SELECT *
FROM ${derived_columns}
LEFT JOIN ${bureau_rollup} USING (sk_id_curr)
LEFT JOIN ${previous_rollup} USING (sk_id_curr)
LEFT JOIN ${installment_rollup} USING (sk_id_curr)
