SELECT
    EXISTS (FROM bureau WHERE sk_id_curr = applicant.sk_id_curr) AS has_bureau,
    EXISTS (FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau) WHERE sk_id_curr = applicant.sk_id_curr)
        AS has_balance,
    EXISTS (FROM previous_application WHERE sk_id_curr = applicant.sk_id_curr) AS has_previous,
    EXISTS (FROM installments_payments WHERE sk_id_curr = applicant.sk_id_curr) AS has_installments,
    count(*) AS n_applicants,
    count(*) FILTER (target = 1) AS n_defaults,
    avg(target) AS default_rate
FROM application_train AS applicant
GROUP BY ALL
