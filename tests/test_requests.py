"""Test JSON request validation, feature alignment and scoring. All payloads, valid or not, are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from arrears.features.manifest import FeatureManifest
from arrears.functions.columns import FEATURE_NAME
from arrears.plans.preparation import build_training_manifest
from arrears.plans.requests import export_request_payloads
from arrears.serving.requests import (
    align_records,
    count_feature_issues,
    judge_requests,
    extract_request_fields,
    build_response_bodies,
)
from arrears.serving.scorer import Scorer, score_requests
from tests.samples import NAN, TOY_BUNDLE, requests, make_table
from tests.support import collect_by_key, collect_records

MANIFEST = TOY_BUNDLE.model.manifest

VALIDATION_CASES = {
    '{"a":1,"c":"x"}': ("ok", 1, []),
    ' [ {"c":"x","\\u0061":1e2,"z":{"a":"nested"}} ]\n': ("ok", 1, []),
    '[{"a":1},{"c":"x"},{}]': ("ok", 3, []),
    '{"a":NaN,"c":null}': ("ok", 1, []),
    '{"a":"bad","a":1,"c":7}': ("ok", 1, []),
    '{"a":' + "9" * 5000 + ',"c":"\\ud800"}': ("ok", 1, []),
    '{"a":1}': ("missing_features", 1, ["c"]),
    '{"A":1,"z":{"c":"x"}}': ("missing_features", 1, ["a", "c"]),
    '{"a":"bad"}': ("missing_features", 1, ["c"]),
    "[]": ("missing_features", 0, ["a", "c"]),
    '{"a":"1","c":"x"}': ("bad_value", 1, []),
    '{"a":"NaN","c":"x"}': ("bad_value", 1, []),
    '[{"a":1,"c":"x"},{"a":true}]': ("bad_value", 2, []),
    '{"a":[1],"c":"x"}': ("bad_value", 1, []),
}
MALFORMED = [
    None,
    "",
    "null",
    "42",
    "{oops",
    "{'a':1,'c':'x'}",
    '{"a":1,"c":"x",}',
    '{"a":1,"c":"x"}{"a":1,"c":"x"}',
    '[{"a":1,"c":"x"},7]',
    '[[{"a":1,"c":"x"}]]',
    '{"a":Infinity,"c":"x"}',
    "[" * 200_000,
]


def test_validation_returns_expected_outcome_per_request(spark):
    expected = VALIDATION_CASES | dict.fromkeys(MALFORMED, ("malformed", None, []))
    validated_df = judge_requests(requests(spark, list(expected)), MANIFEST).orderBy(
        "request_id"
    )
    assert validated_df.select(
        "outcome", "n_records", "missing_features"
    ).collect() == list(expected.values())


def test_invalid_utf8_is_malformed(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("7BFF7D")).cast("string").alias("payload")
    )
    assert judge_requests(invalid_df, MANIFEST).select("outcome").collect() == [
        ("malformed",)
    ]


def test_extracted_fields_preserve_json_types(spark):
    payload = '[{"n":1,"n":-2.5,"N":"3","b":false},{"z":NaN,"l":[1],"o":{},"\\u00e9":"a\\nb"}]'
    fields_df = extract_request_fields(
        requests(spark, [payload, "[{}]", *MALFORMED])
    ).drop("request_id")
    assert fields_df.collect() == [
        (1, "n", "number", -2.5, None),
        (1, "N", "string", None, "3"),
        (1, "b", "boolean", None, "false"),
        (2, "z", "null", None, None),
        (2, "l", "list", None, None),
        (2, "o", "object", None, None),
        (2, "é", "string", None, "a\nb"),
    ]


def test_records_are_aligned_in_payload_order(spark):
    aligned_df = align_records(
        requests(spark, ['[{"c":"new","z":0,"a":2},{"c":5},{"a":NaN,"c":""}]', "?"]),
        MANIFEST,
    )
    assert sorted(
        aligned_df.select(
            "request_id", "record_no", "numeric_values", "categorical_values"
        ).collect()
    ) == [
        (0, 1, [2.0], ["new"]),
        (0, 2, [None], [None]),
        (0, 3, [None], [""]),
        (1, 0, None, None),
    ]


def test_issues_are_counted_per_feature(spark):
    manifest = FeatureManifest(("a", "fine", "c"), ("c",))
    payloads = [
        '{"a":"x","fine":1}',
        '[{"a":"x","c":null,"fine":1},{"a":"y"}]',
        '[{"c":5,"fine":1},{"a":null,"fine":0}]',
        "{",
    ]
    issues_df = count_feature_issues(requests(spark, payloads), manifest)
    assert sorted(issues_df.collect()) == [
        ("a", 0, 1, 2),
        ("c", 1, 0, 1),
        ("fine", 0, 0, 0),
    ]


def test_scored_and_rejected_requests_are_partitioned_by_status(spark, tmp_path):
    TOY_BUNDLE.save(spark, str(tmp_path / "bundle"))
    payloads = [
        '[{"a":null,"c":"unseen"},{"a":NaN,"c":null},{},{"c":"é"}]',
        '{"a":"abc","c":"x"}',
    ]
    score_requests(str(tmp_path / "bundle"), requests(spark, payloads), str(tmp_path))

    scored_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/answers/status={status}")
        for status in ("scored", "refused")
    )
    missing_prob, known_prob = (
        pytest.approx(1 / (1 + math.exp(margin))) for margin in (2.0, 1.5)
    )
    decisions_df = scored_df.orderBy("record_no").select(
        "default_probability", "prediction_f1", "prediction_high_recall"
    )
    assert [tuple(row) for row in decisions_df.collect()] == [
        (missing_prob, 0, 1)
    ] * 3 + [(known_prob, 1, 1)]
    errors_df = rejected_df.select(
        "record_no", "outcome", "bad_features", "payload", "default_probability"
    )
    assert errors_df.collect() == [(0, "bad_value", ["a"], payloads[1], None)]


def test_response_status_codes_and_bodies(spark):
    batch_payload = json.dumps([{"a": i % 2 * 5, "c": "x"} for i in range(12)])
    results_df = Scorer(spark, TOY_BUNDLE).answer(
        requests(spark, [batch_payload, '{"a":1}', '{"a":"1","c":"x"}', "{"])
    )
    responses = collect_by_key(build_response_bodies(results_df), "request_id")
    bodies = [json.loads(responses[request_id]["body"]) for request_id in range(4)]

    assert [responses[request_id]["status_code"] for request_id in range(4)] == [
        200,
        400,
        500,
        500,
    ]
    assert [decision["prediction_high_recall"] for decision in bodies[0]] == [0, 1] * 6
    assert set(bodies[0][0]) == {
        "default_probability",
        "prediction_f1",
        "prediction_high_recall",
    }
    assert bodies[1] == {"error": "missing_features", "missing_features": ["c"]}
    assert all(list(body) == ["error"] and body["error"] for body in bodies[2:])


def test_payloads_serialize_edge_case_values(spark):
    values = [(0.1 + 0.2, 'a "b"\n霧'), (None, None), (NAN, ""), (-math.inf, "NaN")]
    df = make_table(spark, "a double, c string", values)
    payloads = [
        json.loads(payload) for (payload,) in df.select(MANIFEST.payload(df)).collect()
    ]
    assert [payload["c"] for payload in payloads] == [text for _, text in values]
    assert [payload["a"] for payload in payloads] == [
        0.1 + 0.2,
        None,
        None,
        math.nextafter(-math.inf, 0),
    ]


def test_payload_keys_match_feature_names_exactly(spark):
    names = ("n_Active", "n_active", 'n_${a}.`b` "c"')
    df = spark.range(1).select(
        *[
            F.lit(i).alias(f"c{i}", metadata={FEATURE_NAME: n})
            for i, n in enumerate(names)
        ]
    )
    (payload,) = df.select(FeatureManifest(names, ()).payload(df)).first()
    assert json.loads(payload) == {name: value for value, name in enumerate(names)}


def test_exported_payloads_pass_validation(spark, rough_dir, tmp_path):
    manifest = build_training_manifest(spark, rough_dir)
    exported_df = export_request_payloads(spark, rough_dir, str(tmp_path))
    payloads = [row["payload"] for row in collect_records(exported_df)]

    assert (
        len(payloads)
        == spark.read.parquet(f"{rough_dir}/application_new.parquet").count()
    )
    assert all(tuple(json.loads(payload)) == manifest.features for payload in payloads)
    assert sorted(
        row.value for row in spark.read.text(str(tmp_path / "payloads")).collect()
    ) == sorted(payloads)
    assert judge_requests(exported_df, manifest).select(
        "outcome"
    ).distinct().collect() == [("ok",)]
