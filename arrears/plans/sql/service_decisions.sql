-- The relation "probabilities" with both predictions of the scoring service.
SELECT *,
    (default_probability >= 0.16e0)::INT AS prediction_f1,
    (default_probability >= 0.10e0)::INT AS prediction_high_recall
FROM probabilities
