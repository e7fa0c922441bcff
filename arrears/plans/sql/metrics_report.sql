SELECT model_version, summary.*, roc_auc AS oof_roc_auc, pr_auc AS oof_pr_auc, threshold_f1, threshold_high_recall,
    (
        SELECT coalesce(list({'fold': fold, 'roc_auc': roc_auc, 'pr_auc': pr_auc} ORDER BY fold), [])
        FROM ${fold_metrics}
        WHERE roc_auc IS NOT NULL
    ) AS fold_results
FROM ${cv_summary} AS summary
POSITIONAL JOIN ${ranking_metrics}
POSITIONAL JOIN ${select_thresholds}
