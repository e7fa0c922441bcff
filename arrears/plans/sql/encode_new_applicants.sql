WITH applications AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM application_new),
coded AS (
    SELECT *
    FROM (
        UNPIVOT applications
        ON contract_kind, income_kind, education, family_state, housing, occupation, employer_sector, branch_region
        INTO NAME feature_name VALUE category
    )
    LEFT JOIN ${category_dictionary} USING (feature_name, category)
)
SELECT applications.sk_id_curr,
    max(code) FILTER (feature_name = 'contract_kind') AS contract_kind_code,
    max(code) FILTER (feature_name = 'income_kind') AS income_kind_code,
    max(code) FILTER (feature_name = 'education') AS education_code,
    max(code) FILTER (feature_name = 'family_state') AS family_state_code,
    max(code) FILTER (feature_name = 'housing') AS housing_code,
    max(code) FILTER (feature_name = 'occupation') AS occupation_code,
    max(code) FILTER (feature_name = 'employer_sector') AS employer_sector_code,
    max(code) FILTER (feature_name = 'branch_region') AS branch_region_code,
    (count(category) - count(code))::INT AS n_unseen
FROM applications LEFT JOIN coded USING (row_no)
GROUP BY row_no, applications.sk_id_curr
