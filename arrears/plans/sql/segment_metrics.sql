WITH scores AS (SELECT channel AS scope, * FROM ${labelled_scores}),
decisions AS (SELECT channel AS point, label, score >= 0.10e0 AS flagged FROM scores)
SELECT scope AS channel, n_rows, n_positive, roc_auc, pr_auc, precision, recall
FROM ${rank_quality} JOIN ${decision_quality} ON scope IS NOT DISTINCT FROM point
