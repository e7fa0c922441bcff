"""Jobs that inspect and prepare raw JSON scoring requests without requiring a model."""

from pyspark.sql import DataFrame, SparkSession

from arrears.features.manifest import FeatureManifest
from arrears.features.table import feature_table
from arrears.plans.preparation import build_training_manifest
from arrears.schema import APPLICANT_ID
from arrears.serving.drift import DriftBaseline
from arrears.serving.requests import (
    align_records,
    count_feature_issues,
    is_accepted,
    judge_requests,
    extract_request_fields,
    status_code,
)
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "align_request_features",
    "export_request_payloads",
    "feature_drift_report",
    "missing_feature_report",
    "parse_request_records",
    "validate_requests",
]


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``scoring_requests`` table with enough partitions to parse it in parallel."""
    return ensure_parallelism(read_table(spark, data_dir, "scoring_requests"))


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of each well-formed request with its JSON type and value."""
    return extract_request_fields(read_requests(spark, data_dir))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all requests, quarantining rejected ones with their payloads in the ``accepted=false`` partition."""
    output_dir = output_dir or new_temp_path(spark, "validation")
    validated = judge_requests(
        read_requests(spark, data_dir), build_training_manifest(spark, data_dir)
    )
    stored = store(
        validated.withColumn("accepted", is_accepted()),
        f"{output_dir}/requests",
        ["accepted"],
    )
    return stored.select(
        "request_id", "outcome", status_code(), "n_records", "missing_features"
    )


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each accepted record in the model's feature order."""
    records = align_records(
        read_requests(spark, data_dir), build_training_manifest(spark, data_dir)
    )
    return records.filter(is_accepted()).select(
        "request_id", "record_no", "numeric_values", "categorical_values"
    )


def missing_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each model feature is missing, invalid or null in requests."""
    return count_feature_issues(
        read_requests(spark, data_dir), build_training_manifest(spark, data_dir)
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Write a per-feature drift report comparing accepted records with the training distribution.

    By default, the ``baseline`` is computed from the training tables and saved too. Pass the ``baseline_dir``
    of a previous run to skip reading those tables.
    """
    output_dir = output_dir or new_temp_path(spark, "drift")
    if baseline_dir is None:
        applications = ensure_parallelism(
            read_table(spark, data_dir, "application_train")
        )
        features = feature_table(
            applications, read_history(spark, data_dir), unique_ids=True
        )
        manifest = FeatureManifest.of_table(features)
        train_values = features.select(*manifest.values(features)).toDF(
            "numeric_values", "categorical_values"
        )
        baseline = DriftBaseline.create(
            store(train_values, new_temp_path(spark, "values")),
            manifest,
            f"{output_dir}/baseline",
        )
    else:
        baseline = DriftBaseline.load(spark, baseline_dir)
    live_records = align_records(
        read_requests(spark, data_dir), baseline.manifest
    ).filter(is_accepted())
    return store(baseline.compare(live_records), f"{output_dir}/drift_report")


def export_request_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the JSON payload that the scoring service expects for each new applicant.

    ``payloads`` holds one record per line. Records omit applicant IDs, so ``payloads_by_applicant`` retains them.
    """
    output_dir = output_dir or new_temp_path(spark, "payloads")
    manifest = build_training_manifest(spark, data_dir)
    applications = ensure_parallelism(read_table(spark, data_dir, "application_new"))
    features = feature_table(
        applications, read_history(spark, data_dir), manifest.statuses
    )
    records = features.select(APPLICANT_ID, manifest.payload(features).alias("payload"))
    stored = store(records, f"{output_dir}/payloads_by_applicant")
    stored.select("payload").write.mode("overwrite").text(f"{output_dir}/payloads")
    return stored
