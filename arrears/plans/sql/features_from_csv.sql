WITH records AS MATERIALIZED ${csv_typed_records},
applications AS (
    SELECT line_id,
        integers['sk_id_curr'] AS sk_id_curr,
        integers['target'] AS target,
        numbers['amt_credit'] AS amt_credit,
        numbers['amt_income_total'] AS amt_income_total,
        numbers['amt_annuity'] AS amt_annuity,
        numbers['amt_goods_price'] AS amt_goods_price,
        numbers['cnt_fam_members'] AS cnt_fam_members,
        integers['days_birth'] AS days_birth,
        integers['days_employed'] AS days_employed,
        numbers['ext_source_1'] AS ext_source_1,
        numbers['ext_source_2'] AS ext_source_2,
        numbers['ext_source_3'] AS ext_source_3
    FROM records
    WHERE file_name = 'application_train.csv'
),
bureau AS (
    SELECT
        integers['sk_id_curr'] AS sk_id_curr,
        integers['sk_id_bureau'] AS sk_id_bureau,
        integers['days_credit'] AS days_credit,
        numbers['amt_credit_sum'] AS amt_credit_sum,
        numbers['amt_credit_sum_debt'] AS amt_credit_sum_debt,
        numbers['amt_credit_sum_overdue'] AS amt_credit_sum_overdue,
        integers['credit_day_overdue'] AS credit_day_overdue,
        texts['credit_active'] AS credit_active
    FROM records
    WHERE file_name = 'bureau.csv'
),
bureau_balance AS (
    SELECT
        integers['sk_id_bureau'] AS sk_id_bureau,
        integers['months_balance'] AS months_balance
    FROM records
    WHERE file_name = 'bureau_balance.csv'
),
previous_application AS (
    SELECT
        integers['sk_id_curr'] AS sk_id_curr,
        integers['sk_id_prev'] AS sk_id_prev,
        numbers['amt_application'] AS amt_application,
        numbers['amt_credit'] AS amt_credit,
        numbers['amt_annuity'] AS amt_annuity,
        integers['days_decision'] AS days_decision,
        numbers['cnt_payment'] AS cnt_payment,
        texts['name_contract_status'] AS name_contract_status
    FROM records
    WHERE file_name = 'previous_application.csv'
),
installments_payments AS (
    SELECT
        integers['sk_id_curr'] AS sk_id_curr,
        integers['sk_id_prev'] AS sk_id_prev,
        numbers['amt_payment'] AS amt_payment,
        numbers['amt_instalment'] AS amt_instalment,
        integers['days_entry_payment'] AS days_entry_payment,
        integers['days_instalment'] AS days_instalment
    FROM records
    WHERE file_name = 'installments_payments.csv'
)
SELECT * EXCLUDE (
    amt_credit, amt_income_total, amt_annuity, amt_goods_price, cnt_fam_members, days_birth, days_employed,
    ext_source_1, ext_source_2, ext_source_3
)
FROM ${applicant_features}
