-- A loan's mid-rank among all loans, less that within its class, counts the loans of the other class below it.
WITH ranked AS (
    SELECT scope, label,
        nullif(count(*) OVER (PARTITION BY scope) - count(*) OVER (PARTITION BY scope, label), 0) AS n_others,
        (rank() OVER m + count(*) OVER m - rank() OVER m_own - count(*) OVER m_own) / 2 AS below_model,
        (rank() OVER b + count(*) OVER b - rank() OVER b_own - count(*) OVER b_own) / 2 AS below_baseline
    FROM ${scoped_scores}
    WHERE NOT isnan(baseline_score)
    WINDOW m AS (PARTITION BY scope ORDER BY score), m_own AS (PARTITION BY scope, label ORDER BY score),
        b AS (PARTITION BY scope ORDER BY baseline_score), b_own AS (PARTITION BY scope, label ORDER BY baseline_score)
),
placed AS (
    SELECT scope, label,
        abs(1 - label - below_model / n_others) AS model, abs(1 - label - below_baseline / n_others) AS baseline
    FROM ranked
)
SELECT scope, count(*) AS n_rows,
    avg(model) FILTER (label = 0) AS roc_auc,
    sqrt(var_samp(model) FILTER (label = 0) / count(*) FILTER (label = 0)
        + var_samp(model) FILTER (label = 1) / count(*) FILTER (label = 1)) AS roc_auc_error,
    avg(baseline) FILTER (label = 0) AS baseline_roc_auc,
    roc_auc - baseline_roc_auc AS gain,
    sqrt(var_samp(model - baseline) FILTER (label = 0) / count(*) FILTER (label = 0)
        + var_samp(model - baseline) FILTER (label = 1) / count(*) FILTER (label = 1)) AS gain_error,
    gain - 1.959964 * gain_error AS gain_low,
    gain + 1.959964 * gain_error AS gain_high
FROM placed
GROUP BY scope
