SELECT *,
    amt_payment / nullif(amt_instalment, 0) AS payment_perc,
    amt_instalment - amt_payment AS payment_diff,
    CASE WHEN days_entry_payment < days_instalment THEN 0 ELSE days_entry_payment - days_instalment END AS dpd,
    CASE WHEN days_instalment < days_entry_payment THEN 0 ELSE days_instalment - days_entry_payment END AS dbd
FROM (
    SELECT * REPLACE (
        if(isnan(amt_payment), NULL, amt_payment) AS amt_payment,
        if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment
    )
    FROM installments_payments
)
