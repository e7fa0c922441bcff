"""Test tree scoring against a reference traversal, and model bundle persistence."""

import json
import math
import random
from dataclasses import replace

import pytest

from arrears.features.manifest import FeatureManifest, MissingColumnsError
from arrears.functions.decisions import Thresholds
from arrears.model import bundle
from arrears.model.bundle import (
    FEATURE_CONFIG,
    METRICS,
    THRESHOLD_CONFIG,
    Bundle,
    write_feature_config,
)
from arrears.model.trees import TreeEnsemble, trees_as_nodes
from tests.samples import NAN, TOY_BUNDLE, make_table
from tests.support import collect_records, session_settings, predict_reference

TREE_SCHEMA = (
    "tree_no bigint, nodes array<struct<node_no:bigint, feature_name:string, threshold:double,"
    " categories:array<string>, missing_left:boolean, leaf_value:double>>"
)
ROW_SCHEMA = "Zeta double, alpha double, kind string"
NUMBERS = [-1.0, 0.0, 0.5, 2.0]
CATEGORIES = ["a", "A", "", "é"]


def random_tree(rng, n_leaves):
    tree, leaf_nodes = {}, [1]
    while len(leaf_nodes) < n_leaves:
        node_no = leaf_nodes.pop(rng.randrange(len(leaf_nodes)))
        name = rng.choice(["Zeta", "alpha", "kind"])
        categories = {"categories": rng.sample(CATEGORIES, rng.randrange(3))}
        split_condition = (
            categories if name == "kind" else {"threshold": rng.choice(NUMBERS)}
        )
        tree[node_no] = {
            "feature_name": name,
            "missing_left": rng.random() < 0.5,
            **split_condition,
        }
        leaf_nodes += [2 * node_no, 2 * node_no + 1]
    return tree | {
        node_no: {"leaf_value": rng.uniform(-1, 1)} for node_no in leaf_nodes
    }


def make_tree_table(spark, trees):
    return make_table(spark, TREE_SCHEMA, list(enumerate(trees_as_nodes(trees)))[::-1])


def test_imported_trees_match_reference_traversal(spark):
    rng = random.Random(5)
    trees = [
        random_tree(rng, n_leaves) for n_leaves in (1, 2, 3, 40, 40, 128, 129, 400)
    ]
    numbers = [*NUMBERS, None, NAN, math.inf, -math.inf]
    categories = [*CATEGORIES, None, "unseen"]
    df = make_table(
        spark,
        ROW_SCHEMA,
        [(x, y, category) for x in numbers for y in numbers for category in categories],
    )
    model = TreeEnsemble.from_table(make_tree_table(spark, trees))
    assert model.manifest == FeatureManifest(("Zeta", "alpha", "kind"), ("kind",))

    margins = model.staged_margins(spark, skip=2)(*model.manifest.values(df))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        scored_rows = collect_records(
            df.withColumns(
                {"probability": model.probability_in(df), "margins": margins}
            )
        )
    for row in scored_rows:
        assert row["probability"] == pytest.approx(predict_reference(trees, row))
        staged_probs = [
            predict_reference(trees[:rounds], row)
            for rounds in range(3, len(trees) + 1)
        ]
        assert [
            1 / (1 + math.exp(-margin)) for margin in row["margins"]
        ] == pytest.approx(staged_probs)


@pytest.mark.parametrize("trees", [[], [{1: {"leaf_value": 0.0}}]])
def test_model_without_splits_predicts_constant(spark, trees):
    model = TreeEnsemble.from_table(make_tree_table(spark, trees))
    df = spark.range(2)
    assert df.select(model.probability_in(df)).collect() == [(0.5,), (0.5,)]


def test_from_table_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="bytes"):
        TreeEnsemble.from_table(
            make_tree_table(spark, TOY_BUNDLE.model.trees), max_bytes=100
        )


def test_scoring_raises_on_missing_feature_columns(spark):
    with pytest.raises(MissingColumnsError, match="a, c"):
        TOY_BUNDLE.model.probability_in(make_table(spark, "A double", []))


def test_bundle_overwrites_previous_version_and_round_trips(spark, tmp_path):
    bundle_dir = tmp_path / "new" / "bundle"
    replace(
        TOY_BUNDLE, model=TOY_BUNDLE.model.first(1), thresholds=Thresholds(0.5, 0.4)
    ).save(spark, str(bundle_dir))
    TOY_BUNDLE.save(spark, str(bundle_dir))

    assert Bundle.load(spark, str(bundle_dir)) == TOY_BUNDLE
    assert json.loads((bundle_dir / FEATURE_CONFIG).read_text()) == {
        "model_version": "v2_multitable",
        "n_features": 2,
        "feature_columns": ["a", "c"],
        "categorical_columns": ["c"],
        **TOY_BUNDLE.stamp,
    }
    assert json.loads((bundle_dir / THRESHOLD_CONFIG).read_text()) == {
        "model_version": "v2_multitable",
        "threshold_f1": 0.16,
        "threshold_high_recall": 0.1,
        "high_recall_target": 0.6,
        **TOY_BUNDLE.stamp,
    }


def test_load_accepts_manually_edited_thresholds(spark, tmp_path):
    TOY_BUNDLE.save(spark, str(tmp_path))
    config_path = tmp_path / THRESHOLD_CONFIG
    config_path.write_text(config_path.read_text().replace("0.16", "0.2"))
    assert Bundle.load(spark, str(tmp_path)).thresholds == Thresholds(0.2, 0.1)


def test_load_rejects_missing_or_inconsistent_bundle(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, str(tmp_path))
    TOY_BUNDLE.save(spark, str(tmp_path))
    write_feature_config(spark, str(tmp_path), FeatureManifest(("b",), ()))
    with pytest.raises(ValueError, match="does not belong"):
        Bundle.load(spark, str(tmp_path))


@pytest.mark.parametrize("stop_at", [FEATURE_CONFIG, THRESHOLD_CONFIG])
def test_load_rejects_partial_bundle_until_save_is_retried(
    spark, tmp_path, monkeypatch, stop_at
):
    def write_or_interrupt(spark, path, document, indent, write=bundle.write_document):
        if path.endswith(stop_at):
            raise InterruptedError
        write(spark, path, document, indent)

    new_bundle = Bundle(
        TOY_BUNDLE.model.first(1), Thresholds(0.3, 0.2), settings={"final_rounds": 1}
    )
    TOY_BUNDLE.save(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bundle, "write_document", write_or_interrupt)
        new_bundle.save(spark, str(tmp_path))
    with pytest.raises(bundle.MixedBundleError, match=stop_at):
        Bundle.load(spark, str(tmp_path))
    new_bundle.save(spark, str(tmp_path))
    assert Bundle.load(spark, str(tmp_path)) == new_bundle


def test_save_clears_stale_metrics(spark, tmp_path):
    (tmp_path / METRICS).write_text('{"oof_roc_auc": 0.9}')
    TOY_BUNDLE.save(spark, str(tmp_path))
    assert json.loads((tmp_path / METRICS).read_text()) == {
        "model_version": "v2_multitable",
        **TOY_BUNDLE.stamp,
    }


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr("arrears.model.trees.MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="sent to executors"):
        TOY_BUNDLE.model.probability(spark)
