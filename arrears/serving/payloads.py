"""Parse and validate JSON scoring request payloads in Arrow batches on the executors.

Spark's JSON readers cannot enforce the validation rules: they accept trailing text after the first value,
and either fail to distinguish ``1`` from ``"1"`` or reject unquoted ``NaN`` and duplicate keys.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Record = dict[str, Any]
# A record's feature values as (numeric, categorical).
Values = tuple[list, list]

OK = "ok"
MISSING_FEATURES = "missing_features"
BAD_VALUE = "bad_value"
MALFORMED = "malformed"

FIELD_SCHEMA = pa.schema(
    {
        "record_no": pa.int32(),
        "field_name": pa.string(),
        "value_kind": pa.string(),
        "number_value": pa.float64(),
        "text_value": pa.string(),
    }
)

_JSON_TYPE_NAMES = {
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "list",
    dict: "object",
}
_NUMBER_OR_NULL = {float, type(None)}
_FIELDS_PER_BATCH = 50_000
# Small enough for a batch's Python objects to stay in the CPU cache until they are converted to Arrow.
_REQUESTS_PER_BATCH = 64


def parse_records(payload: bytes | None) -> list[Record] | None:
    """Parse a JSON object or array of objects into records, with numbers as floats. Return None for other input."""
    if payload is None:
        return None
    try:
        body = json.loads(
            payload.decode(), parse_int=float, parse_constant=_nan_as_null
        )
    except (ValueError, RecursionError):
        return None
    records = body if isinstance(body, list) else [body]
    return records if all(isinstance(record, dict) for record in records) else None


def judge(
    payload: bytes | None,
    features: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    extract: Callable[[list[Values]], Any],
) -> dict[str, Any]:
    """Validate a request and return its outcome, any errors and, if accepted, ``extract`` applied to its values."""
    result = {"outcome": MALFORMED, "missing_features": [], "bad_features": []}
    records = parse_records(payload)
    if records is None:
        return result
    result["n_records"] = len(records)

    values, missing_features = [], features
    for record in records:
        try:
            values.append(
                (
                    [*map(record.__getitem__, numeric)],
                    [*map(record.__getitem__, categorical)],
                )
            )
            missing_features = []
        except KeyError:
            values.append(
                ([*map(record.get, numeric)], [*map(record.get, categorical)])
            )
            missing_features = [name for name in missing_features if name not in record]
    if missing_features:
        return result | {
            "outcome": MISSING_FEATURES,
            "missing_features": list(missing_features),
        }
    if all(
        _NUMBER_OR_NULL.issuperset(map(type, numeric_values))
        for numeric_values, _ in values
    ):
        return result | {"outcome": OK, "content": extract(values)}
    values_by_feature = zip(
        numeric, *(numeric_values for numeric_values, _ in values), strict=True
    )
    bad_features = [
        name
        for name, *feature_values in values_by_feature
        if not _NUMBER_OR_NULL.issuperset(map(type, feature_values))
    ]
    return result | {"outcome": BAD_VALUE, "bad_features": bad_features}


def validate_payloads(
    payloads: pa.Array,
    validate_one: Callable[[bytes | None], dict],
    result_type: pa.DataType,
) -> pa.Array:
    """Validate a batch of payloads and return the results as an Arrow array."""
    chunks = (
        payloads.slice(offset, _REQUESTS_PER_BATCH)
        for offset in range(0, max(len(payloads), 1), _REQUESTS_PER_BATCH)
    )
    return pa.concat_arrays(
        [
            pa.array([*map(validate_one, chunk.to_pylist())], result_type)
            for chunk in chunks
        ]
    )


def build_validation_result_type(content_type: pa.DataType) -> pa.StructType:
    """Build the Arrow type for the validation result returned by ``judge``."""
    names = pa.list_(pa.string())
    return pa.struct(
        {
            "outcome": pa.string(),
            "n_records": pa.int32(),
            "missing_features": names,
            "bad_features": names,
            "content": content_type,
        }
    )


def aligned_values(values: list[Values]) -> list[Values]:
    """Convert each record's values to model input, replacing non-string categorical values with None."""
    return [
        (numeric_values, [*map(_sanitize_text, categorical_values)])
        for numeric_values, categorical_values in values
    ]


def empty_counts(values: list[Values], names: Sequence[str]) -> list[tuple[str, int]]:
    """Count null values for each feature in ``names``, omitting features with no nulls."""
    named_values = (
        pair
        for numeric_values, categorical_values in values
        for pair in zip(names, numeric_values + categorical_values, strict=True)
    )
    return list(Counter(name for name, value in named_values if value is None).items())


def field_batches(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flatten batches of request IDs and payloads into batches with the ID and ``FIELD_SCHEMA`` columns."""
    rows: list[tuple] = []
    for batch in requests:
        schema = FIELD_SCHEMA.insert(0, batch.schema[0])
        for request_id, payload in zip(*batch.to_pydict().values(), strict=True):
            for record_no, record in enumerate(parse_records(payload) or (), start=1):
                rows += [
                    (
                        request_id,
                        record_no,
                        _sanitize_text(name),
                        *_describe_value(value),
                    )
                    for name, value in record.items()
                ]
            if len(rows) >= _FIELDS_PER_BATCH:
                yield _build_field_batch(rows, schema)
                rows = []
    if rows:
        yield _build_field_batch(rows, schema)


def _build_field_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _describe_value(value: Any) -> tuple[str, float | None, str | None]:
    json_type = _JSON_TYPE_NAMES[type(value)]
    if json_type == "number":
        return json_type, value, None
    return (
        json_type,
        None,
        json.dumps(value) if json_type == "boolean" else _sanitize_text(value),
    )


def _sanitize_text(value: Any) -> str | None:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode. Return None for non-strings."""
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _nan_as_null(constant: str) -> None:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON")
