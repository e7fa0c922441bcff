WITH probabilities AS (SELECT loan_id, if(isnan(score), NULL, score) AS default_probability FROM backtest_scores)
SELECT * FROM ${service_decisions}
