-- The relation "applications" with NaN as null in the inputs, followed by the derived columns.
SELECT * EXCLUDE (outside_scores),
    amt_credit / nullif(amt_income_total + 1e-6, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total + 1e-6, 0) AS annuity_income_ratio,
    amt_credit / nullif(amt_annuity + 1e-6, 0) AS credit_annuity_ratio,
    amt_goods_price / nullif(amt_credit + 1e-6, 0) AS goods_credit_ratio,
    amt_income_total / nullif(cnt_fam_members + 1e-6, 0) AS income_per_person,
    -days_birth / 365.25e0 AS age_years,
    CASE WHEN days_employed < 0 THEN -days_employed / 365.25e0 END AS employed_years,
    employed_years / nullif(age_years + 1e-6, 0) AS employed_age_ratio,
    list_avg(outside_scores) AS ext_source_mean,
    list_min(outside_scores) AS ext_source_min,
    list_max(outside_scores) AS ext_source_max,
    list_stddev_samp(outside_scores) AS ext_source_std
FROM (
    SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS outside_scores
    FROM (
        SELECT * REPLACE (
            if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
            if(isnan(amt_income_total), NULL, amt_income_total) AS amt_income_total,
            if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
            if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
            if(isnan(cnt_fam_members), NULL, cnt_fam_members) AS cnt_fam_members,
            if(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
            if(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
            if(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3
        )
        FROM applications
    )
)
