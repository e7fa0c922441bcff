"""Validate raw JSON scoring requests, align their features and build responses.

Requests are rows with a ``request_id`` and a ``payload``. Each is validated independently, in a single
pass and without a shuffle, so the same operators work on batch and streaming DataFrames.
"""

from collections.abc import Callable
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from arrears.features.manifest import FeatureManifest
from arrears.functions.columns import typed_literal
from arrears.functions.decisions import DECISION_COLUMNS
from arrears.serving.payloads import (
    BAD_VALUE,
    FIELD_SCHEMA,
    MALFORMED,
    MISSING_FEATURES,
    OK,
    Values,
    aligned_values,
    empty_counts,
    field_batches,
    judge,
    validate_payloads,
    build_validation_result_type,
)

# HTTP status code for each validation outcome, and the error message returned for rejected requests.
STATUS_CODES = {OK: 200, MISSING_FEATURES: 400, BAD_VALUE: 500, MALFORMED: 500}
ERRORS = {
    MISSING_FEATURES: "missing_features",
    BAD_VALUE: "a numeric feature holds something other than a number or null",
    MALFORMED: "the body must be one JSON object or one list of objects",
}

_ALIGNED_RECORDS_TYPE = pa.list_(
    pa.struct(
        {
            "numeric_values": pa.list_(pa.float64()),
            "categorical_values": pa.list_(pa.string()),
        }
    )
)
_NULL_COUNTS_TYPE = pa.list_(pa.struct({"feature_name": pa.string(), "n": pa.int32()}))


def is_accepted() -> Column:
    """Return a boolean column that is true for requests that passed validation."""
    return F.col("outcome") == OK


def status_code() -> Column:
    """Return the HTTP status code for a request's validation outcome."""
    return typed_literal(STATUS_CODES, "map<string,int>")[F.col("outcome")].alias(
        "status_code"
    )


def extract_request_fields(requests: DataFrame) -> DataFrame:
    """Return one row per record and top-level key of each well-formed request, including unknown keys."""
    payloads_df = requests.select("request_id", F.col("payload").cast("binary"))
    return payloads_df.mapInArrow(
        field_batches,
        StructType([payloads_df.schema[0], *from_arrow_schema(FIELD_SCHEMA)]),
    )


def judge_requests(requests: DataFrame, manifest: FeatureManifest) -> DataFrame:
    """Validate requests and append ``outcome``, ``n_records``, ``missing_features`` and ``bad_features``.

    A feature is missing only if no record in the request has its key. The ``payload`` is retained only
    for rejected requests.
    """
    return _with_validation_results(requests, manifest, len, pa.int32()).drop("content")


def align_records(requests: DataFrame, manifest: FeatureManifest) -> DataFrame:
    """Validate like ``judge_requests``, then explode to one row per accepted record with values in manifest order.

    ``record_no`` is 1-based. A rejected request produces a single row with ``record_no`` 0 and null
    ``numeric_values`` and ``categorical_values``.
    """
    return (
        _with_validation_results(
            requests, manifest, aligned_values, _ALIGNED_RECORDS_TYPE
        )
        .select("*", F.posexplode_outer("content").alias("_position", "_record"))
        .select(
            "*",
            F.coalesce(F.col("_position") + 1, F.lit(0)).alias("record_no"),
            "_record.*",
        )
        .drop("content", "_position", "_record")
    )


def count_feature_issues(requests: DataFrame, manifest: FeatureManifest) -> DataFrame:
    """Count, per feature, requests that omit it, requests with an invalid value, and accepted records with no value."""
    count_nulls = partial(
        empty_counts, names=(*manifest.numeric, *manifest.categorical)
    )
    validated_df = _with_validation_results(
        requests, manifest, count_nulls, _NULL_COUNTS_TYPE
    )
    rejection_counts = F.transform(
        F.concat("missing_features", "bad_features"),
        lambda name: F.struct(name.alias("feature_name"), F.lit(1).alias("n")),
    )
    outcome_by_metric = {
        "n_requests_lacking": MISSING_FEATURES,
        "n_requests_bad": BAD_VALUE,
        "n_records_empty": OK,
    }
    agg_exprs = [
        F.sum(F.when(F.col("outcome") == outcome, F.col("n")).otherwise(0)).alias(name)
        for name, outcome in outcome_by_metric.items()
    ]
    # Union in the manifest rows (null outcome) so that features with no issues still appear in the report.
    return (
        validated_df.select(
            "outcome", F.inline(F.coalesce("content", rejection_counts))
        )
        .unionByName(
            manifest.as_table(requests.sparkSession).select("feature_name"),
            allowMissingColumns=True,
        )
        .groupBy("feature_name")
        .agg(*agg_exprs)
    )


def build_response_bodies(responses: DataFrame) -> DataFrame:
    """Aggregate per-record scorer output into ``request_id``, ``status_code`` and a JSON ``body``.

    Each group contains the decisions for a single request, so its size is bounded by the original request row.
    """
    decision = F.struct("record_no", F.struct(*DECISION_COLUMNS).alias("decision"))
    per_request_df = responses.groupBy("request_id", "outcome", "missing_features").agg(
        F.sort_array(F.collect_list(decision)).alias("records")
    )
    error_struct = F.struct(
        typed_literal(ERRORS, "map<string,string>")[F.col("outcome")].alias("error"),
        F.when(F.col("outcome") == MISSING_FEATURES, F.col("missing_features")).alias(
            "missing_features"
        ),
    )
    decisions_json = F.to_json("records.decision")
    error_json = F.to_json(error_struct, {"ignoreNullFields": "true"})
    body = F.when(is_accepted(), decisions_json).otherwise(error_json)
    return per_request_df.select("request_id", status_code(), body.alias("body"))


def _with_validation_results(
    requests: DataFrame,
    manifest: FeatureManifest,
    extract: Callable[[list[Values]], Any],
    content_type: pa.DataType,
) -> DataFrame:
    feature_names = {
        "features": manifest.features,
        "numeric": manifest.numeric,
        "categorical": manifest.categorical,
    }
    validate_one = partial(judge, **feature_names, extract=extract)
    result_type = build_validation_result_type(content_type)

    @F.arrow_udf(from_arrow_type(result_type))
    def validate_payloads_udf(payloads: pa.Array) -> pa.Array:
        return validate_payloads(payloads, validate_one, result_type)

    # Marked non-deterministic only to stop the optimizer from duplicating the parsing in a pushed-down filter.
    validation_result = validate_payloads_udf.asNondeterministic()(
        F.col("payload").cast("binary")
    )
    validated_df = (
        requests.withColumn("_verdict", validation_result)
        .select("*", "_verdict.*")
        .drop("_verdict")
    )
    return validated_df.withColumn("payload", F.when(~is_accepted(), F.col("payload")))
