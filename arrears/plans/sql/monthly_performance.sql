WITH scores AS (
    SELECT date_trunc('month', scored_at)::DATE AS scope, label, score
    FROM ${labelled_scores}
    WHERE scored_at IS NOT NULL
),
levels AS (
    SELECT scope, avg(score) AS mean_score, avg(label) AS default_rate, avg(pow(score - label, 2)) AS brier_score
    FROM scores
    GROUP BY scope
)
SELECT scope AS month_start, * EXCLUDE (scope) FROM ${rank_quality} JOIN levels USING (scope)
