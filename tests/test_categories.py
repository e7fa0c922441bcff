"""Tests for category dictionaries and encoding of low- and high-cardinality features."""

import pytest

from arrears.operators.categories import (
    MAX_INLINE_CATEGORIES,
    build_dictionary,
    known_categories,
    with_category_codes,
)
from tests.samples import make_table
from tests.support import collect_records

SCHEMA = "few string, `many.kinds` string, empty string"
FEATURES = ["few", "many.kinds", "empty"]
FEW_CATEGORIES = ["", "NA", "a", "a ", "é", "é", "～", "\U0001f600"]
MANY_CATEGORIES = sorted(f"kind {i}" for i in range(2 * MAX_INLINE_CATEGORIES))


@pytest.fixture
def known(spark):
    rows = [
        (FEW_CATEGORIES[i % len(FEW_CATEGORIES)], category, None)
        for i, category in enumerate(MANY_CATEGORIES)
    ]
    return make_table(
        spark, SCHEMA, [*rows, (None, MANY_CATEGORIES[-1], None), ("é", None, None)]
    )


@pytest.mark.parametrize("per_task", [10, 1_000_000])
def test_codes_follow_code_point_order(spark, known, per_task):
    entries = collect_records(build_dictionary(known, FEATURES, per_task))
    expected = [
        (name, *entry)
        for name, values in (("few", FEW_CATEGORIES), ("many.kinds", MANY_CATEGORIES))
        for entry in enumerate(values)
    ]
    assert (
        sorted(
            (entry["feature_name"], entry["code"], entry["category"])
            for entry in entries
        )
        == expected
    )


def test_unseen_and_null_categories_encode_as_null(spark, known):
    input_df = make_table(
        spark,
        SCHEMA,
        [
            ("", MANY_CATEGORIES[300], "x"),
            ("A", "kind", None),
            (None, None, None),
            (None, None, None),
        ],
    )
    encoded_df = with_category_codes(
        input_df, build_dictionary(known, FEATURES), FEATURES
    )
    assert encoded_df.columns == [*FEATURES, "category_codes"]
    assert (
        sorted((row["category_codes"] for row in collect_records(encoded_df)), key=str)
        == [[0, 300, None]] + [[None] * 3] * 3
    )


def test_no_categorical_features_yields_empty_codes(spark):
    df = spark.range(1)
    assert collect_records(with_category_codes(df, build_dictionary(df, []), [])) == [
        {"id": 0, "category_codes": []}
    ]


def test_collects_all_categories_unless_byte_limit_is_exceeded(known):
    dictionary = build_dictionary(known, FEATURES)
    assert known_categories(dictionary, FEATURES, 10**6) == {
        "few": FEW_CATEGORIES,
        "many.kinds": MANY_CATEGORIES,
        "empty": [],
    }
    with pytest.raises(ValueError, match="bytes"):
        known_categories(dictionary, FEATURES, 1000)
