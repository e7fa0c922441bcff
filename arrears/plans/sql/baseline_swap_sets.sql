SELECT operating_point, threshold,
    ['neither', 'model', 'baseline', 'both'][1 + (score >= threshold)::INT + 2 * (baseline_score >= threshold)::INT]
        AS flagged_by,
    count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive, avg(label) AS default_rate
FROM (
    SELECT *, unnest(['f1', 'high_recall']) AS operating_point, unnest([0.16, 0.10]::DOUBLE[]) AS threshold
    FROM ${labelled_scores}
    WHERE NOT isnan(baseline_score)
)
GROUP BY operating_point, threshold, flagged_by
