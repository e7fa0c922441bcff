-- The id, the target and the inputs of the derived columns.
SELECT sk_id_curr, target, amt_credit, amt_income_total, amt_annuity, amt_goods_price, cnt_fam_members,
    days_birth, days_employed, ext_source_1, ext_source_2, ext_source_3
FROM application_train
