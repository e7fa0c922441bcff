SELECT *
FROM (
    SELECT sk_id_curr,
        count(sk_id_bureau) AS buro_credit_count,
        avg(days_credit) AS buro_days_credit_mean,
        min(days_credit) AS buro_days_credit_min,
        max(days_credit) AS buro_days_credit_max,
        avg(amt_credit_sum) AS buro_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0) AS buro_credit_sum_sum,
        avg(amt_credit_sum_debt) AS buro_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS buro_debt_sum,
        avg(amt_credit_sum_overdue) AS buro_overdue_mean,
        max(credit_day_overdue) AS buro_day_overdue_max,
        avg(months_balance_count) AS buro_months_balance_count_mean
    FROM ${bureau_with_balance}
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
LEFT JOIN (
    SELECT sk_id_curr, list({'status': status, 'n': n} ORDER BY status) AS buro_status_counts
    FROM ${bureau_status_counts}
    GROUP BY sk_id_curr
) USING (sk_id_curr)
