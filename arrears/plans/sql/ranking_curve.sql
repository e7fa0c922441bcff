SELECT *, tp / (tp + fp) AS precision,
    tp / nullif(max(tp) OVER (), 0) AS recall,
    fp / nullif(max(fp) OVER (), 0) AS false_positive_rate
FROM (
    SELECT *, (sum(n_positive) OVER falling)::BIGINT AS tp, (sum(n_negative) OVER falling)::BIGINT AS fp
    FROM (
        SELECT score, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
        FROM ${labelled_scores}
        GROUP BY score
    )
    WINDOW falling AS (ORDER BY score DESC)
)
