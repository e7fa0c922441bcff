SELECT * REPLACE (
    if(isnan(amt_credit_sum), NULL, amt_credit_sum) AS amt_credit_sum,
    if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt) AS amt_credit_sum_debt,
    if(isnan(amt_credit_sum_overdue), NULL, amt_credit_sum_overdue) AS amt_credit_sum_overdue
)
FROM bureau LEFT JOIN ${balance_rollup} USING (sk_id_bureau)
