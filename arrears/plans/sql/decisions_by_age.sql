WITH applications AS (SELECT sk_id_curr AS row_no, * FROM application_train),
scored AS MATERIALIZED (
    SELECT target AS label, default_probability AS score,
        CASE WHEN days_birth < 0 THEN least(greatest(10 * floor(days_birth / -3652.5e0), 20), 60)::BIGINT END AS age_band
    FROM ${deployed_probabilities}
),
rates AS (
    SELECT operating_point, threshold, age_band,
        count(*) AS n_rows, avg(label) AS default_rate, avg(score) AS mean_score,
        avg((score < threshold)::INT) AS approval_rate,
        avg((score >= threshold)::INT) FILTER (label = 1) AS recall,
        avg((score >= threshold)::INT) FILTER (label = 0) AS false_positive_rate
    FROM (
        SELECT *, unnest(['f1', 'high_recall']) AS operating_point, unnest([0.16, 0.10]::DOUBLE[]) AS threshold
        FROM scored
    )
    GROUP BY operating_point, threshold, age_band
)
SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY operating_point), 0) AS impact_ratio FROM rates
