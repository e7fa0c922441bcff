WITH points AS (
    UNPIVOT (SELECT threshold_f1 AS f1, threshold_high_recall AS high_recall, 0.5e0 AS half FROM ${select_thresholds})
    ON COLUMNS(*) INTO NAME operating_point VALUE threshold
),
decisions AS (
    SELECT points AS point, label, score >= threshold AS flagged FROM points LEFT JOIN ${labelled_scores} ON true
)
SELECT point.operating_point, point.threshold, * EXCLUDE point FROM ${decision_quality}
