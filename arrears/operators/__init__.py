"""General DataFrame operators: rollups, joins, folds, ranking metrics and record parsing."""
