"""Test threshold sweeps and threshold selection."""

import math

import numpy as np
import pytest
from arrears.operators.ranking import filter_labelled_scores
from arrears.plans.evaluation import approx_recall_threshold
from tests.samples import make_table
from tests.support import collect_by_key

LABELS = [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]
SCORES = [0.9, 0.6, 0.405, 0.405, 0.255, 0.205, 0.155, 0.105, 0.055, 0.025]


def make_scores(spark, labels, scores):
    rows = [(1, label, score) for label, score in zip(labels, scores, strict=True)]
    return make_table(spark, "fold int, label bigint, score double", rows)


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_approx_thresholds_meet_target_recall(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    loans = filter_labelled_scores(
        spark.read.parquet(f"{input_dir}/backtest_scores.parquet")
    ).toPandas()
    positives = loans.score[loans.label == 1].to_numpy()

    results_by_target = collect_by_key(
        approx_recall_threshold(spark, input_dir), "target_percent"
    )
    assert sorted(results_by_target) == [50, 60, 70, 80, 90]
    for percent, row in results_by_target.items():
        threshold = row["threshold"]
        assert threshold in positives
        assert (
            np.mean(positives > threshold) - 0.002
            <= percent / 100
            <= np.mean(positives >= threshold) + 0.002
        )
        flagged_labels = loans.label[loans.score >= threshold]
        expected = (
            len(flagged_labels),
            flagged_labels.mean(),
            np.mean(positives >= threshold),
        )
        assert (row["n_flagged"], row["precision"], row["recall"]) == pytest.approx(
            expected
        )
