WITH scores AS (SELECT 'all' AS scope, * FROM ${labelled_scores})
SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(n_positive), 0) AS n_positive,
    max(roc_auc) AS roc_auc, max(pr_auc) AS pr_auc
FROM ${rank_quality}
