WITH applications AS (
    SELECT sk_id_curr, amt_credit, amt_income_total, amt_annuity, amt_goods_price, cnt_fam_members,
        days_birth, days_employed, ext_source_1, ext_source_2, ext_source_3
    FROM application_new
)
SELECT * EXCLUDE (buro_status_counts, prev_status_counts)
FROM ${applicant_features}
LEFT JOIN (
    SELECT sk_id_curr,
        count(*) FILTER (credit_active = 'Active') AS buro_active_count,
        count(*) FILTER (credit_active = 'Closed') AS buro_closed_count
    FROM bureau
    WHERE credit_active IS NOT NULL
    GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr,
        count(*) FILTER (name_contract_status = 'Approved') AS prev_approved_count,
        count(*) FILTER (name_contract_status = 'Refused') AS prev_refused_count
    FROM previous_application
    WHERE name_contract_status IS NOT NULL
    GROUP BY sk_id_curr
) USING (sk_id_curr)
