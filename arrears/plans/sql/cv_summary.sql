SELECT count(roc_auc)::INT AS cv_folds,
    avg(roc_auc) AS cv_roc_auc_mean, stddev_pop(roc_auc) AS cv_roc_auc_std,
    avg(pr_auc) AS cv_pr_auc_mean, stddev_pop(pr_auc) AS cv_pr_auc_std
FROM ${fold_metrics}
