WITH decisions AS (
    SELECT {'step': step, 'threshold': threshold} AS point, label, score >= cutoff AS flagged
    FROM ${cutoffs} LEFT JOIN ${labelled_scores} ON true
)
SELECT point.step, point.threshold, * EXCLUDE point FROM ${decision_quality}
