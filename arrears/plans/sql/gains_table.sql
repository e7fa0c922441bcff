SELECT band, min(score) AS lowest_score, max(score) AS highest_score,
    count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    avg(score) AS mean_score, avg(label) AS default_rate, avg(pow(score - label, 2)) AS brier_score,
    avg(label) / nullif(max(overall_rate), 0) AS lift,
    max(defaults_caught) AS recall,
    max(defaults_caught - repaid_caught) AS separation
FROM (
    SELECT score, label,
        10 * (rank() OVER falling - 1) // count(*) OVER () + 1 AS band,
        avg(label) OVER () AS overall_rate,
        sum(label) OVER falling / nullif(sum(label) OVER (), 0) AS defaults_caught,
        sum(1 - label) OVER falling / nullif(sum(1 - label) OVER (), 0) AS repaid_caught
    FROM ${labelled_scores}
    WINDOW falling AS (ORDER BY score DESC)
)
GROUP BY band
