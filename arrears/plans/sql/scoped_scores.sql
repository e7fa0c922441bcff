SELECT 'all' AS scope, * FROM ${labelled_scores}
UNION ALL
SELECT fold::VARCHAR, * FROM ${labelled_scores} WHERE fold IS NOT NULL
