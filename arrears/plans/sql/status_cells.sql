-- A count for every applicant and status in the relation "status_rows", zeros included.
WITH used AS (SELECT * FROM status_rows WHERE sk_id_curr IS NOT NULL AND status IS NOT NULL),
cells AS (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT status) FROM used)) AS status
    FROM (SELECT DISTINCT sk_id_curr FROM used)
)
SELECT sk_id_curr, status, coalesce(n, 0) AS n
FROM cells LEFT JOIN (SELECT sk_id_curr, status, count(*) AS n FROM used GROUP BY ALL) USING (sk_id_curr, status)
