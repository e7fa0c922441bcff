SELECT *, amt_application / nullif(amt_credit, 0) AS app_credit_ratio
FROM (
    SELECT * REPLACE (
        if(isnan(amt_application), NULL, amt_application) AS amt_application,
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(cnt_payment), NULL, cnt_payment) AS cnt_payment
    )
    FROM previous_application
)
