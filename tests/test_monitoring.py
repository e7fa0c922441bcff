"""Test calibration, drift detection and model explanations against brute-force references."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from arrears.features.manifest import FeatureManifest
from arrears.model.explanations import compute_node_weights, with_explanations
from arrears.model.shapley import add_contributions, expected_value
from arrears.model.traversal import RowBatch
from arrears.model.trees import TreeEnsemble
from arrears.operators.calibration import fit_calibration, with_calibrated_probability
from arrears.plans.deployed import deployed_model_applicants, explain_decisions
from arrears.plans.evaluation import calibrate_probabilities
from arrears.plans.requests import feature_drift_report
from arrears.serving.drift import DriftBaseline
from arrears.sources.tables import read_table
from tests.samples import NAN, make_table
from tests.support import assert_same_rows, collect_by_key, collect_records


def test_calibration_matches_isotonic_regression(spark, rough_dir):
    loans = collect_records(read_table(spark, rough_dir, "backtest_scores"))
    valid_scores = {
        loan["loan_id"]: loan["score"]
        for loan in loans
        if loan["score"] is not None and 0 <= loan["score"] <= 1
    }
    samples = [
        (loan["score"], loan["label"])
        for loan in loans
        if loan["loan_id"] in valid_scores and loan["label"] in (0, 1)
    ]
    scores, inverse = np.unique([score for score, _ in samples], return_inverse=True)
    cum_rows, cum_defaults = (
        np.append(0, np.cumsum(np.bincount(inverse, w)))
        for w in (None, [label for _, label in samples])
    )
    # Max-min formula: maximize over start indices the minimum mean over end indices.
    rates = np.zeros(len(scores))
    for start in range(len(scores)):
        means = (cum_defaults[start + 1 :] - cum_defaults[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        rates[start:] = np.maximum(
            rates[start:], np.minimum.accumulate(means[::-1])[::-1]
        )

    calibrated = {
        loan_id: float(np.interp(score, scores, rates))
        for loan_id, score in valid_scores.items()
    }
    expected = [
        {
            "loan_id": loan["loan_id"],
            "calibrated_probability": calibrated.get(loan["loan_id"]),
        }
        for loan in loans
    ]
    assert_same_rows(calibrate_probabilities(spark, rough_dir), expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [((0, 1), [0.0, 0.5, 1.0]), ((1, 0), [0.5] * 3), ((None, 2), [None] * 3)],
)
def test_calibration_clamps_outside_knots_and_is_null_without_knots(
    spark, labels, expected
):
    knots = fit_calibration(
        make_table(spark, "score double, label long", list(zip([0.25, 0.75], labels)))
    )
    scores_df = make_table(
        spark, "score double", [(0.0,), (0.5,), (1.0,), (1.5,), (NAN,), (None,)]
    )
    assert [
        row[1] for row in with_calibrated_probability(scores_df, knots).collect()
    ] == [*expected, None, None, None]


def stability_index(train, live):
    non_missing = sorted(
        value for value in train if value is not None and value == value
    )
    edges = [
        non_missing[-(-k * len(non_missing) // 10) - 1]
        for k in range(1, 10)
        if non_missing
    ]

    def assign_bin(value):
        if value is None or value != value:
            return None
        if isinstance(value, str):
            return value if value in non_missing else ...
        return sum(value - edge > 1e-7 for edge in edges)

    train_counts, live_counts = (
        Counter(map(assign_bin, values)) for values in (train, live)
    )
    proportions = [
        (
            max(train_counts[key] / len(train), 1e-4),
            max(live_counts[key] / len(live), 1e-4),
        )
        for key in train_counts | live_counts
    ]
    return (
        sum((q - p) * math.log(q / p) for p, q in proportions),
        train_counts[None],
        live_counts[None],
    )


def test_drift_from_saved_baseline_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    manifest = FeatureManifest(("smooth", "tied", "empty", "kind"), ("kind",))

    def generate_rows(size, shift, categories):
        tied = [0.0, 0.0, 1.0, 1.0 + shift * 1e-8, math.inf, math.inf, NAN, None]
        return [
            (
                [rng.gauss(shift), rng.choice(tied), shift or None],
                [rng.choice(categories)],
            )
            for _ in range(size)
        ]

    schema = "numeric_values array<double>, categorical_values array<string>"
    train = generate_rows(333, 0.0, ["a", "A", "", "gone", None])
    live = generate_rows(100, 1.0, ["a", "a ", "new", "", None])
    DriftBaseline.create(make_table(spark, schema, train), manifest, str(tmp_path))
    baseline = DriftBaseline.load(spark, str(tmp_path))
    report = collect_by_key(
        baseline.compare(make_table(spark, schema, live)), "feature_name"
    )
    for position, name in enumerate(manifest.features):
        psi, *missing_counts = stability_index(
            *([sum(row, [])[position] for row in rows] for rows in (train, live))
        )
        assert list(report[name].values()) == [
            name,
            333,
            100,
            *missing_counts,
            pytest.approx(psi),
        ]
    assert {
        (row.n_live, row.psi)
        for row in baseline.compare(make_table(spark, schema, [])).collect()
    } == {(0, None)}


def test_drift_job_reuses_saved_baseline(spark, rough_dir, tmp_path):
    report = feature_drift_report(spark, rough_dir, str(tmp_path))
    assert report.filter("psi >= 0 AND n_train = 250").count() == report.count() > 50
    assert_same_rows(
        feature_drift_report(spark, rough_dir, baseline_dir=str(tmp_path / "baseline")),
        report,
    )


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(1)
    names = ("a", "b", "c", "d")

    def build_tree(node_no):
        if node_no >= 128 or (node_no > 3 and rng.random() < 0.35):
            return {node_no: {"leaf_value": rng.gauss()}}
        split = {
            "feature_name": rng.choice(names),
            "threshold": rng.random(),
            "missing_left": rng.random() < 0.5,
        }
        return {node_no: split} | build_tree(2 * node_no) | build_tree(2 * node_no + 1)

    def select_child(tree, node_no, row):
        node = tree[node_no]
        value = row[node["feature_name"]]
        return 2 * node_no + (
            not (node["missing_left"] if value is None else value <= node["threshold"])
        )

    def compute_expectation(tree, node_no, row, coalition, node_rows):
        if "leaf_value" in tree[node_no]:
            return tree[node_no]["leaf_value"]
        total = 0.0
        for child in (2 * node_no, 2 * node_no + 1):
            child_rows = [
                sample
                for sample in node_rows
                if select_child(tree, node_no, sample) == child
            ]
            weight = len(child_rows) / len(node_rows) if node_rows else 0.5
            branch_prob = (
                select_child(tree, node_no, row) == child
                if tree[node_no]["feature_name"] in coalition
                else weight
            )
            total += branch_prob and branch_prob * compute_expectation(
                tree, child, row, coalition, child_rows
            )
        return total

    model = TreeEnsemble(
        (build_tree(1), build_tree(1), {1: {"leaf_value": 0.5}}),
        FeatureManifest(names, ()),
    )
    rows = [
        tuple(rng.choice([None, rng.random(), rng.random()]) for _ in names)
        for _ in range(36)
    ]
    train_df, test_df = (
        make_table(spark, "a double, b double, c double, d double", subset)
        for subset in (rows[:30], rows[30:])
    )
    train_rows = collect_records(train_df)
    for row in collect_records(
        with_explanations(test_df, model, compute_node_weights(model, train_df))
    ):
        expected = Counter()
        for order in permutations(names):
            values = [
                sum(
                    compute_expectation(tree, 1, row, order[:n], train_rows)
                    for tree in model.trees
                )
                for n in range(5)
            ]
            expected.update(dict(zip(order, np.diff(values) / 24)))
        assert row["base_value"] == pytest.approx(values[0])
        assert dict(entry.values() for entry in row["contributions"]) == pytest.approx(
            expected, abs=1e-12
        )


def test_explanations_reconstruct_deployed_probabilities(spark, rough_dir):
    explanations_df = explain_decisions(spark, rough_dir)
    decisions_df = deployed_model_applicants(spark, rough_dir)
    assert_same_rows(
        *(
            df.select("sk_id_curr", "default_probability")
            for df in (explanations_df, decisions_df)
        )
    )
    for row in collect_records(explanations_df):
        margin = row["base_value"] + sum(
            entry["contribution"] for entry in row["contributions"]
        )
        assert 1 / (1 + math.exp(-margin)) == pytest.approx(
            row["default_probability"], rel=1e-9
        )


def test_deep_tree_contributions_stay_within_memory_budget():
    names = [f"x{level}" for level in range(10)]
    n_rows = 50_000
    tree = {2**10: {"leaf_value": 1.0, "weight": 0.8}}
    for level, name in enumerate(names):
        tree[2**level] = {
            "feature_name": name,
            "threshold": 0.8,
            "missing_left": True,
            "weight": 0.8,
        }
        tree[2 * 2**level + 1] = {"leaf_value": -level / 10, "weight": 0.2}

    def profile_contributions(values):
        numeric = pa.FixedSizeListArray.from_arrays(values.ravel(), len(names))
        batch = RowBatch(numeric, None, names, {}, False)
        contributions = np.zeros(values.T.shape)
        tracemalloc.start()
        add_contributions(tree, batch, dict(zip(names, contributions, strict=True)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.allclose(
            expected_value(tree) + contributions.sum(axis=0),
            next(batch.margins([tree])),
            rtol=0,
            atol=1e-12,
        )
        return contributions, peak_bytes

    values = np.random.default_rng(0).random((n_rows, len(names)))
    contributions, peak_bytes = profile_contributions(values)
    assert peak_bytes < 200 * n_rows
    assert np.array_equal(
        contributions[:, 7:10], profile_contributions(values[7:10])[0]
    )
