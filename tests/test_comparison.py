"""Tests for comparing a model with its baseline, using a brute-force pairwise reference."""

import numpy as np
import pytest

from arrears.operators.comparison import compare_roc_auc, compute_swap_sets
from tests.samples import make_table
from tests.support import collect_by_key

SCHEMA = "segment string, label bigint, score double, baseline_score double"


def test_auc_gain_and_standard_errors_match_pairwise_reference(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(90) % 3 // 2
    score_arrays = [np.round(rng.normal(strength * labels), 1) for strength in (2, 1)]
    rows = [
        (None, *loan)
        for loan in zip(
            labels.tolist(), *(scores.tolist() for scores in score_arrays), strict=True
        )
    ]
    rows += [("repaid", 0, 0.1, 0.2)] * 2 + [
        ("pair", 0, 0.0, 0.9),
        ("pair", 1, -0.0, 0.2),
    ]
    result = collect_by_key(
        compare_roc_auc(make_table(spark, SCHEMA, rows), "segment"), "segment"
    )

    model_wins, baseline_wins = (
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
        for scores in score_arrays
    )
    for metric, wins in {
        "roc_auc": model_wins,
        "gain": model_wins - baseline_wins,
    }.items():
        variance = sum(
            wins.mean(axis).var(ddof=1) / wins.shape[1 - axis] for axis in (0, 1)
        )
        assert (result[None][metric], result[None][f"{metric}_error"]) == pytest.approx(
            (wins.mean(), variance**0.5)
        )
    assert (result["repaid"]["n_rows"], result["repaid"]["gain"]) == (2, None)
    assert (result["pair"]["gain"], result["pair"]["gain_error"]) == (0.5, None)


def test_score_equal_to_threshold_is_flagged(spark):
    loans = make_table(
        spark, SCHEMA, [(None, 1, 0.16, 0.1), (None, 0, 0.5, 0.1), (None, 0, 0.1, 0.16)]
    )
    assert sorted(compute_swap_sets(loans, {"f1": 0.16}).collect()) == [
        ("f1", 0.16, "baseline", 1, 0, 0.0),
        ("f1", 0.16, "model", 2, 1, 0.5),
    ]
