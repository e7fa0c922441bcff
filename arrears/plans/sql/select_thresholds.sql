SELECT 'v2_multitable' AS model_version,
    (SELECT threshold FROM ${threshold_sweep} ORDER BY f1 DESC, step LIMIT 1) AS threshold_f1,
    (SELECT threshold FROM ${recall_floor_candidates} WHERE place = 1) AS threshold_high_recall,
    0.6e0 AS high_recall_target
