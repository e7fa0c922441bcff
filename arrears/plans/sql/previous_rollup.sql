SELECT *
FROM (
    SELECT sk_id_curr,
        count(sk_id_prev) AS prev_count,
        avg(amt_application) AS prev_amt_application_mean,
        avg(amt_credit) AS prev_amt_credit_mean,
        avg(amt_annuity) AS prev_amt_annuity_mean,
        avg(app_credit_ratio) AS prev_app_credit_ratio_mean,
        avg(days_decision) AS prev_days_decision_mean,
        avg(cnt_payment) AS prev_cnt_payment_mean
    FROM ${previous_credit_ratio}
    WHERE sk_id_curr IS NOT NULL
    GROUP BY sk_id_curr
)
LEFT JOIN (
    SELECT sk_id_curr, list({'status': status, 'n': n} ORDER BY status) AS prev_status_counts
    FROM ${previous_status_counts}
    GROUP BY sk_id_curr
) USING (sk_id_curr)
