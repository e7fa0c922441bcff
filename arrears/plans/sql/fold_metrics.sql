WITH scores AS (SELECT fold AS scope, * FROM ${labelled_scores} WHERE fold IS NOT NULL)
SELECT scope AS fold, * EXCLUDE scope FROM ${rank_quality}
