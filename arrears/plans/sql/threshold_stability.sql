WITH loans AS (SELECT * FROM ${labelled_scores} WHERE fold IS NOT NULL),
on_others AS (
    WITH decisions AS (
        SELECT {'fold': left_out, 'threshold': threshold} AS point, label, score >= cutoff AS flagged
        FROM (SELECT *, unnest((SELECT list(DISTINCT fold) FROM loans)) AS left_out FROM ${cutoffs})
        LEFT JOIN loans ON fold <> left_out
    )
    SELECT point.fold, point.threshold, precision, recall, f1 FROM ${decision_quality}
),
chosen AS (
    SELECT fold,
        first(threshold ORDER BY f1 DESC, threshold) AS threshold_f1,
        first(threshold ORDER BY precision DESC, f1 DESC, threshold) FILTER (recall >= 0.6e0) AS threshold_high_recall
    FROM on_others
    GROUP BY fold
),
at_f1 AS (
    WITH decisions AS (SELECT fold AS point, label, score >= threshold_f1 AS flagged FROM loans NATURAL JOIN chosen)
    SELECT point AS fold, f1 AS held_out_f1 FROM ${decision_quality}
),
at_high_recall AS (
    WITH decisions AS (
        SELECT fold AS point, label, score >= threshold_high_recall AS flagged
        FROM loans NATURAL JOIN chosen
        WHERE threshold_high_recall IS NOT NULL
    )
    SELECT point AS fold, precision AS held_out_precision, recall AS held_out_recall FROM ${decision_quality}
)
SELECT * FROM chosen JOIN at_f1 USING (fold) LEFT JOIN at_high_recall USING (fold)
