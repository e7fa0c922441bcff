WITH own AS (
    SELECT column_name, data_type, ordinal_position
    FROM information_schema.columns
    WHERE table_name = 'application_train' AND column_name NOT IN ('sk_id_curr', 'target')
),
blocks AS (
    SELECT
        flatten([
            (SELECT list(column_name ORDER BY ordinal_position) FROM own WHERE data_type IN ('BIGINT', 'DOUBLE')),
            ['buro_credit_count', 'buro_days_credit_mean', 'buro_days_credit_min', 'buro_days_credit_max',
             'buro_credit_sum_mean', 'buro_credit_sum_sum', 'buro_debt_mean', 'buro_debt_sum', 'buro_overdue_mean',
             'buro_day_overdue_max', 'buro_months_balance_count_mean'],
            (SELECT list(feature_name ORDER BY status)
             FROM (SELECT DISTINCT feature_name, status FROM ${bureau_status_counts})),
            ['prev_count', 'prev_amt_application_mean', 'prev_amt_credit_mean', 'prev_amt_annuity_mean',
             'prev_app_credit_ratio_mean', 'prev_days_decision_mean', 'prev_cnt_payment_mean'],
            (SELECT list(feature_name ORDER BY status)
             FROM (SELECT DISTINCT feature_name, status FROM ${previous_status_counts})),
            ['instal_count', 'instal_payment_perc_mean', 'instal_payment_perc_min', 'instal_payment_diff_mean',
             'instal_payment_diff_sum', 'instal_dpd_mean', 'instal_dpd_max', 'instal_dbd_mean',
             'instal_amt_payment_mean'],
            ['credit_income_ratio', 'annuity_income_ratio', 'credit_annuity_ratio', 'goods_credit_ratio',
             'income_per_person', 'age_years', 'employed_years', 'employed_age_ratio', 'ext_source_mean',
             'ext_source_min', 'ext_source_max', 'ext_source_std']
        ]) AS numbers,
        (SELECT list(column_name ORDER BY ordinal_position) FROM own WHERE data_type = 'VARCHAR') AS texts
)
SELECT feature_name, position::INT AS position, position > n_numbers AS is_categorical
FROM (
    SELECT unnest(list_concat(numbers, texts)) AS feature_name,
        generate_subscripts(list_concat(numbers, texts), 1) AS position,
        len(numbers) AS n_numbers
    FROM blocks
)
