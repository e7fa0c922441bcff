WITH applicants AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_new),
links AS (
    SELECT 'bureau' AS table_name, sk_id_curr AS link, sk_id_curr IN (FROM applicants) AS has_parent,
        to_json(child) AS content
    FROM ${bureau_with_balance} AS child
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, sk_id_bureau IN (SELECT sk_id_bureau FROM bureau), to_json(child)
    FROM bureau_balance AS child
    UNION ALL
    SELECT 'previous_application', sk_id_curr, sk_id_curr IN (FROM applicants), to_json(child)
    FROM ${previous_credit_ratio} AS child
    UNION ALL
    SELECT 'installments_payments', sk_id_curr, sk_id_curr IN (FROM applicants), to_json(child)
    FROM ${payment_behaviour} AS child
)
SELECT table_name,
    count(content) AS n_rows,
    count(content) - count(link) AS n_null_key,
    count(link) FILTER (has_parent IS NOT TRUE) AS n_orphan_rows,
    count(DISTINCT link) AS n_keys,
    coalesce(max(rows_of_key), 0) AS max_rows_per_key,
    count(content) - count(DISTINCT content) AS n_repeated_rows
FROM (SELECT unnest(['bureau', 'bureau_balance', 'previous_application', 'installments_payments']) AS table_name)
LEFT JOIN (SELECT *, count(link) OVER (PARTITION BY table_name, link) AS rows_of_key FROM links) USING (table_name)
GROUP BY table_name
