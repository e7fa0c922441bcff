"""Test memory use and ordering in batch request validation. All payloads, valid or not, are synthetic."""

import json
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest

from arrears.serving.payloads import (
    judge,
    validate_payloads,
    build_validation_result_type,
)

FEATURE_NAMES = [f"x{index}" for index in range(100)]
VALIDATION_RESULT_TYPE = build_validation_result_type(pa.list_(pa.float64()))

validate_one = partial(
    judge,
    features=FEATURE_NAMES,
    numeric=FEATURE_NAMES,
    categorical=[],
    extract=lambda values: values[0][0],
)


def test_validation_does_not_materialize_full_batch_as_python_objects():
    payloads = pa.array([json.dumps(dict.fromkeys(FEATURE_NAMES, 1.5)).encode()] * 2000)
    tracemalloc.start()
    try:
        results = validate_payloads(payloads, validate_one, VALIDATION_RESULT_TYPE)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(results) == 2000 and peak_bytes < payloads.nbytes / 2


@pytest.mark.parametrize("n_requests", [0, 64, 131])
def test_validation_preserves_request_order(n_requests):
    payloads = [
        json.dumps(dict.fromkeys(FEATURE_NAMES, n)).encode() if n % 5 else None
        for n in range(n_requests)
    ]
    results = validate_payloads(
        pa.array(payloads, pa.binary()), validate_one, VALIDATION_RESULT_TYPE
    )
    assert results.field("content").to_pylist() == [
        [n] * 100 if n % 5 else None for n in range(n_requests)
    ]
