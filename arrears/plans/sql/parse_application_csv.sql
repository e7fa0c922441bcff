SELECT line_id, problem,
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
    numbers['ext_source_3'] AS ext_source_3,
    texts['contract_kind'] AS contract_kind,
    integers['cnt_children'] AS cnt_children,
    texts['income_kind'] AS income_kind,
    texts['education'] AS education,
    texts['family_state'] AS family_state,
    texts['housing'] AS housing,
    integers['days_registered'] AS days_registered,
    integers['days_phone_change'] AS days_phone_change,
    numbers['car_age'] AS car_age,
    texts['occupation'] AS occupation,
    texts['employer_sector'] AS employer_sector,
    texts['branch_region'] AS branch_region,
    integers['region_rating'] AS region_rating,
    numbers['region_density'] AS region_density,
    integers['apply_hour'] AS apply_hour,
    numbers['home_score_1'] AS home_score_1,
    numbers['home_score_2'] AS home_score_2,
    numbers['home_score_3'] AS home_score_3,
    numbers['home_score_4'] AS home_score_4,
    numbers['home_score_5'] AS home_score_5,
    numbers['home_score_6'] AS home_score_6,
    numbers['home_score_7'] AS home_score_7,
    numbers['home_score_8'] AS home_score_8,
    numbers['home_score_9'] AS home_score_9,
    numbers['home_score_10'] AS home_score_10,
    integers['doc_flag_1'] AS doc_flag_1,
    integers['doc_flag_2'] AS doc_flag_2,
    integers['doc_flag_3'] AS doc_flag_3,
    integers['doc_flag_4'] AS doc_flag_4,
    integers['doc_flag_5'] AS doc_flag_5,
    integers['doc_flag_6'] AS doc_flag_6,
    integers['doc_flag_7'] AS doc_flag_7,
    integers['doc_flag_8'] AS doc_flag_8,
    integers['doc_flag_9'] AS doc_flag_9,
    integers['doc_flag_10'] AS doc_flag_10,
    numbers['enquiries_month'] AS enquiries_month,
    numbers['enquiries_quarter'] AS enquiries_quarter,
    numbers['enquiries_year'] AS enquiries_year,
    numbers['legacy_rating'] AS legacy_rating,
    booleans['paperless'] AS paperless
FROM ${csv_records} LEFT JOIN ${csv_typed_records} USING (line_id, file_name)
WHERE file_name = 'application_train.csv'
