SELECT sk_id_bureau,
    min(months_balance) AS months_balance_min,
    max(months_balance) AS months_balance_max,
    count(months_balance) AS months_balance_count
FROM bureau_balance
WHERE sk_id_bureau IS NOT NULL
GROUP BY sk_id_bureau
