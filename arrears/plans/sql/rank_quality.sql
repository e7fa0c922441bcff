-- Both ranking metrics for each "scope" of the relation "scores", ROC-AUC from the rank sum of the positives.
SELECT scope,
    count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_positive,
    (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
    CASE WHEN n_positive < n_rows THEN avg(precision_here) FILTER (label = 1) END AS pr_auc
FROM (
    SELECT scope, label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY scope ORDER BY score DESC) AS precision_here
    FROM scores
    WINDOW rising AS (PARTITION BY scope ORDER BY score)
)
GROUP BY scope
