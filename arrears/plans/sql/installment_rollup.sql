SELECT sk_id_curr,
    count(sk_id_prev) AS instal_count,
    avg(payment_perc) AS instal_payment_perc_mean,
    min(payment_perc) AS instal_payment_perc_min,
    avg(payment_diff) AS instal_payment_diff_mean,
    coalesce(sum(payment_diff), 0) AS instal_payment_diff_sum,
    avg(dpd) AS instal_dpd_mean,
    max(dpd) AS instal_dpd_max,
    avg(dbd) AS instal_dbd_mean,
    avg(amt_payment) AS instal_amt_payment_mean
FROM ${payment_behaviour}
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
