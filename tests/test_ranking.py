"""Test exact and approximate ranking metrics against brute-force references."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arrears.operators.ranking import (
    summarize_folds,
    filter_labelled_scores,
    compute_ranking_metrics,
    compute_score_bands,
)
from arrears.operators.ranking_estimate import estimate_ranking_metrics
from arrears.plans.evaluation import (
    approx_ranking_metrics,
    approx_score_quantiles,
    fold_metrics,
    ranking_metrics,
)
from tests.samples import NAN, make_table
from tests.support import average_precision, collect_by_key, collect_records, roc_auc

SCHEMA = "segment string, label bigint, score double"
EDGE_CASE_SCORES = st.one_of(
    st.sampled_from([0.0, -0.0, 0.1, 1.0, math.inf, -math.inf]),
    st.floats(allow_nan=False),
)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "A", None]), st.integers(0, 1), EDGE_CASE_SCORES
        ),
        min_size=30,
        max_size=200,
    )
)
def test_exact_metrics_match_brute_force(spark, rows):
    metrics = collect_by_key(
        compute_ranking_metrics(make_table(spark, SCHEMA, rows), ["segment"]), "segment"
    )
    assert set(metrics) == {segment for segment, _, _ in rows}
    for segment, actual in metrics.items():
        labels, scores = zip(
            *[
                (label, score)
                for row_segment, label, score in rows
                if row_segment == segment
            ],
            strict=True,
        )
        assert (actual["n_rows"], actual["n_positive"]) == (len(labels), sum(labels))
        assert actual["roc_auc"] == pytest.approx(roc_auc(labels, scores))
        assert actual["pr_auc"] == pytest.approx(average_precision(labels, scores))


def test_metrics_with_no_valid_rows(spark):
    empty_df = filter_labelled_scores(
        make_table(
            spark,
            SCHEMA,
            [("a", None, 0.5), ("a", 2, 0.5), ("a", 1, NAN), ("a", 0, None)],
        )
    )
    assert collect_records(compute_ranking_metrics(empty_df)) == [
        {"n_rows": 0, "n_positive": 0, "roc_auc": None, "pr_auc": None}
    ]
    assert collect_records(estimate_ranking_metrics(empty_df, ["segment"])) == []


def test_fold_summary_uses_population_stddev(spark):
    folds_df = make_table(
        spark,
        "fold int, roc_auc double, pr_auc double",
        [(3, 0.8, 0.2), (2, None, None), (1, 0.6, 0.2)],
    )
    (summary,) = collect_records(summarize_folds(folds_df))
    assert [result["fold"] for result in summary.pop("fold_results")] == [1, 3]
    assert list(summary.values()) == pytest.approx([2, 0.7, 0.1, 0.2, 0.0])


def test_estimates_stay_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(1)
    risk = rng.beta(1, 8, 4000)
    labels = (rng.random(len(risk)) < risk).astype(int).tolist()
    distributions = {
        "spread": risk,
        "near zero": risk * 1e-12,
        "narrow": 0.3 + risk * 1e-6,
        "mostly tied": np.where(rng.random(len(risk)) < 0.6, 0.08, risk),
        None: 100 * risk - 20,
    }
    rows = [
        (name, *pair)
        for name, scores in distributions.items()
        for pair in zip(labels, scores.tolist(), strict=True)
    ]
    estimates = collect_by_key(
        estimate_ranking_metrics(make_table(spark, SCHEMA, rows), ["segment"]),
        "segment",
    )
    for name, scores in distributions.items():
        assert (estimates[name]["n_rows"], estimates[name]["n_positive"]) == (
            len(labels),
            sum(labels),
        )
        assert estimates[name]["roc_auc"] == pytest.approx(
            roc_auc(labels, scores), abs=0.002
        )
        assert estimates[name]["pr_auc"] == pytest.approx(
            average_precision(labels, scores), abs=0.005
        )


def test_estimates_match_exact_metrics_on_backtest(spark, data_dir):
    exact = {
        str(row.pop("fold")): row
        for row in collect_records(fold_metrics(spark, data_dir))
    }
    (exact["all"],) = collect_records(ranking_metrics(spark, data_dir))
    estimates = {
        row.pop("scope"): row
        for row in collect_records(approx_ranking_metrics(spark, data_dir))
    }
    assert estimates == {
        scope: pytest.approx(row, abs=0.002) for scope, row in exact.items()
    }


@pytest.mark.parametrize("tables", ["data_dir", "rough_dir"])
def test_monthly_quantiles_stay_within_rank_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scores_by_month = {}
    for row in collect_records(
        spark.read.parquet(f"{input_dir}/backtest_scores.parquet")
    ):
        if (
            row["scored_at"]
            and row["score"] is not None
            and not math.isnan(row["score"])
        ):
            scores_by_month.setdefault(
                row["scored_at"].date().replace(day=1), []
            ).append(row["score"])

    quantiles = collect_records(approx_score_quantiles(spark, input_dir))
    assert len(quantiles) == 6 * len(scores_by_month)
    for row in quantiles:
        scores = np.array(scores_by_month[row["month_start"]])
        assert row["n_rows"] == len(scores) and row["score"] in scores
        assert (
            np.mean(scores < row["score"]) - 0.002
            <= row["percent"] / 100
            <= np.mean(scores <= row["score"]) + 0.002
        )


def test_tied_scores_fall_in_same_band(spark):
    rows = [(None, 1, 0.9), (None, 1, 0.9), (None, 0, 0.9), (None, 0, 0.1)]
    bands_df = compute_score_bands(make_table(spark, SCHEMA, rows), n_bands=4).select(
        "band", "n_rows", "lift", "recall", "separation"
    )
    assert sorted(bands_df.collect()) == [
        (1, 3, 4 / 3, 1.0, 0.5),
        (4, 1, 0.0, 1.0, 0.0),
    ]
    assert compute_score_bands(make_table(spark, SCHEMA, [])).isEmpty()
