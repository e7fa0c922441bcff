"""Save and load model bundles: the artifacts produced by training and used for scoring."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from arrears.concurrency import run_jobs_concurrently
from arrears.features.manifest import FeatureManifest
from arrears.functions.decisions import Thresholds
from arrears.model.trees import TreeEnsemble, trees_as_nodes, trees_from_nodes
from arrears.sources.files import (
    read_json_as_table,
    exists,
    try_read_json,
    read_json,
    write_document,
)

# The model version recorded in the bundle's JSON documents, and their file names.
MODEL_VERSION = "v2_multitable"
MODEL_FILE = "model.json"
FEATURE_CONFIG = "feature_config.json"
THRESHOLD_CONFIG = "threshold_config.json"
METRICS = "metrics.json"

THRESHOLD_SCHEMA = "model_version string, threshold_f1 double, threshold_high_recall double, high_recall_target double"

_DIGEST_KEY = "bundle_digest"


class MixedBundleError(ValueError):
    """Raised when a bundle's files are inconsistent, for example after an interrupted save."""


@dataclass(frozen=True)
class Bundle:
    """The artifacts needed to score new rows: the tree ensemble, its feature list and two decision thresholds.

    ``settings`` holds the training settings, if known.
    """

    model: TreeEnsemble
    thresholds: Thresholds
    version: str = MODEL_VERSION
    settings: Mapping[str, Any] | None = None

    @cached_property
    def stamp(self) -> dict[str, str]:
        """The digest of all the bundle's documents, as an entry to embed in each of them."""
        return {
            _DIGEST_KEY: hashlib.sha256(
                json.dumps(self._documents(), sort_keys=True).encode()
            ).hexdigest()
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the bundle's three files, creating ``folder`` or overwriting an existing bundle in it.

        Stale metrics from another bundle are cleared first, leaving only the version and digest in the metrics file.
        """
        metrics_path = f"{folder}/{METRICS}"
        if (
            exists(spark, metrics_path)
            and (try_read_json(spark, metrics_path) or {}).get(_DIGEST_KEY)
            != self.stamp[_DIGEST_KEY]
        ):
            write_document(
                spark, metrics_path, {"model_version": self.version, **self.stamp}
            )
        for name, document in self._documents().items():
            write_document(
                spark,
                f"{folder}/{name}",
                document | self.stamp,
                indent=None if name == MODEL_FILE else 2,
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bundle":
        """Load a bundle from ``folder``. Raises ``MixedBundleError`` unless all its files have the same digest."""
        documents = {}
        for name in (MODEL_FILE, FEATURE_CONFIG, THRESHOLD_CONFIG):
            try:
                documents[name] = read_json(spark, f"{folder}/{name}")
            except ValueError as error:
                raise MixedBundleError(
                    f"{name} in {folder} was not written to its end"
                ) from error
            if documents[name].get(_DIGEST_KEY) != documents[MODEL_FILE].get(
                _DIGEST_KEY
            ):
                raise MixedBundleError(
                    f"{name} in {folder} does not belong to the model beside it"
                )
        model, features, thresholds = documents.values()
        if model["feature_columns"] != features["feature_columns"]:
            raise MixedBundleError(
                f"{FEATURE_CONFIG} in {folder} does not belong to the model beside it"
            )
        manifest = FeatureManifest(
            tuple(features["feature_columns"]), tuple(features["categorical_columns"])
        )
        version = thresholds.pop("model_version")
        _ = thresholds.pop(_DIGEST_KEY, None)
        ensemble = TreeEnsemble(
            trees_from_nodes(model["trees"]), manifest, model["known_categories"]
        )
        return cls(ensemble, Thresholds(**thresholds), version, model.get("settings"))

    def _documents(self) -> dict[str, dict[str, Any]]:
        return {
            MODEL_FILE: {
                "settings": self.settings,
                **_build_model_document(self.model),
            },
            FEATURE_CONFIG: _build_feature_config(self.model.manifest, self.version),
            THRESHOLD_CONFIG: _build_threshold_config(self.thresholds, self.version),
        }


def write_model(spark: SparkSession, folder: str, model: TreeEnsemble) -> None:
    """Write only the model file: the trees and the features and categories they were trained on."""
    write_document(
        spark, f"{folder}/{MODEL_FILE}", _build_model_document(model), indent=None
    )


def write_feature_config(
    spark: SparkSession, folder: str, manifest: FeatureManifest
) -> None:
    """Write only the feature config, which holds the ordered feature list."""
    write_document(
        spark,
        f"{folder}/{FEATURE_CONFIG}",
        _build_feature_config(manifest, MODEL_VERSION),
    )


def write_threshold_config(
    spark: SparkSession, folder: str, thresholds: Thresholds
) -> None:
    """Write only the threshold config, which holds both thresholds and the recall target."""
    write_document(
        spark,
        f"{folder}/{THRESHOLD_CONFIG}",
        _build_threshold_config(thresholds, MODEL_VERSION),
    )


def write_metrics_document(
    folder: str,
    fold_summary: DataFrame,
    pooled_metrics: DataFrame,
    thresholds: Thresholds,
    bundle: Bundle | None = None,
) -> DataFrame:
    """Write the metrics file from ``summarize_folds`` and pooled ``compute_ranking_metrics`` output, and read it back.

    If ``bundle`` is given, the file includes its version and digest.
    """
    spark = fold_summary.sparkSession
    (summary_row,), (pooled_row,) = run_jobs_concurrently(
        spark, fold_summary.collect, pooled_metrics.collect
    )
    fold_metrics = summary_row.asDict(recursive=True)
    fold_results = fold_metrics.pop("fold_results")
    metrics = {
        **fold_metrics,
        "oof_roc_auc": pooled_row.roc_auc,
        "oof_pr_auc": pooled_row.pr_auc,
        "threshold_f1": thresholds.threshold_f1,
        "threshold_high_recall": thresholds.threshold_high_recall,
    }
    document = {
        "model_version": bundle.version if bundle else MODEL_VERSION,
        **metrics,
        "fold_results": fold_results,
    }
    write_document(
        spark, f"{folder}/{METRICS}", document | (bundle.stamp if bundle else {})
    )
    types = {"model_version": "string", **dict(fold_summary.dtypes)}
    schema = ", ".join(f"{name} {types.get(name, 'double')}" for name in document)
    return read_json_as_table(spark, f"{folder}/{METRICS}", schema)


def _build_model_document(model: TreeEnsemble) -> dict[str, Any]:
    return {
        "feature_columns": model.manifest.features,
        "known_categories": model.known_categories,
        "trees": trees_as_nodes(model.trees),
    }


def _build_feature_config(manifest: FeatureManifest, version: str) -> dict[str, Any]:
    return {
        "model_version": version,
        "n_features": len(manifest.features),
        "feature_columns": manifest.features,
        "categorical_columns": manifest.categorical,
    }


def _build_threshold_config(thresholds: Thresholds, version: str) -> dict[str, Any]:
    return {"model_version": version, **asdict(thresholds)}
