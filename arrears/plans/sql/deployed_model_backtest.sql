WITH applications AS (SELECT sk_id_curr AS row_no, * FROM application_train),
scored AS MATERIALIZED (SELECT target AS label, default_probability FROM ${deployed_probabilities}),
scores AS (SELECT 'all' AS scope, label, round(default_probability, 10) AS score FROM scored),
points(operating_point, threshold) AS (VALUES ('f1', 0.16e0), ('high_recall', 0.10e0)),
decisions AS (
    SELECT points AS point, label, default_probability >= threshold AS flagged FROM points LEFT JOIN scored ON true
)
SELECT point.operating_point, point.threshold, quality.* EXCLUDE point, roc_auc, pr_auc
FROM ${decision_quality} AS quality LEFT JOIN ${rank_quality} ON true
