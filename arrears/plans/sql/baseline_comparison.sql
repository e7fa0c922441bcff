WITH loans AS (SELECT * FROM ${scoped_scores} WHERE NOT isnan(baseline_score)),
model AS (WITH scores AS (SELECT * FROM loans) SELECT * FROM ${rank_quality}),
baseline AS (WITH scores AS (SELECT scope, label, baseline_score AS score FROM loans) SELECT * FROM ${rank_quality})
SELECT scope, model.n_rows,
    model.roc_auc, baseline.roc_auc AS baseline_roc_auc, model.roc_auc - baseline.roc_auc AS roc_auc_gain,
    model.pr_auc, baseline.pr_auc AS baseline_pr_auc, model.pr_auc - baseline.pr_auc AS pr_auc_gain
FROM model JOIN baseline USING (scope)
