WITH applications AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM application_new),
probabilities AS (SELECT sk_id_curr, default_probability FROM ${deployed_probabilities})
SELECT * FROM ${service_decisions}
