"""Sample loan data and DataFrame builders for tests. All applicants and amounts are synthetic."""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrears.features.manifest import FeatureManifest
from arrears.functions.decisions import SERVICE_THRESHOLDS
from arrears.model.bundle import Bundle
from arrears.model.trees import TreeEnsemble
from arrears.schema import TRAINING_TABLES, HistoryTables

NAN = float("nan")

APPLICATION = {
    "sk_id_curr": 1,
    "target": 0,
    "amt_credit": 500000.0,
    "amt_income_total": 100000.0,
    "amt_annuity": 25000.0,
    "amt_goods_price": 450000.0,
    "cnt_fam_members": 2.0,
    "days_birth": -10957,
    "days_employed": -1826,
    "ext_source_1": 0.5,
    "ext_source_2": 0.6,
    "ext_source_3": 0.7,
}

# Applicant 1 has a full history, 2 has many missing values, 3 has one credit with null amounts, and 4 has no history.
SPARSE_HISTORY = {
    "bureau": [
        (1, 10, -100, 1000.0, None, 0.0, 0, "Active", None),
        (1, 11, -300, 3000.0, NAN, 20.0, 5, "Bad debt", "note"),
        (2, 12, -50, 500.0, 100.0, 0.0, 0, "Active", None),
        (3, 13, -10, None, None, None, 0, None, None),
        (None, 14, -1, 1.0, 1.0, 0.0, 0, "Sold", None),
    ],
    "bureau_balance": [
        (10, -1),
        (10, -2),
        (10, None),
        (12, None),
        (99, -1),
        (None, -3),
    ],
    "previous_application": [
        (1, 20, 100.0, 0.0, None, -10, None, "Refused"),
        (1, 21, 100.0, 50.0, 5.0, -30, 12.0, "Approved"),
        (2, None, 100.0, 0.0, NAN, -5, None, "Refused"),
    ],
    "installments_payments": [
        (1, 20, 50.0, 100.0, -20, -30),
        (1, 20, 10.0, 0.0, -64, -60),
        (1, 21, None, 100.0, None, -90),
        (2, 22, NAN, 100.0, None, -5),
    ],
}

# A model with numeric feature "a" and categorical feature "c".
TOY_BUNDLE = Bundle(
    TreeEnsemble(
        (
            {
                1: {"feature_name": "a", "threshold": 1.0, "missing_left": False},
                2: {"leaf_value": -3.0},
                3: {"leaf_value": -2.0},
            },
            {
                1: {"feature_name": "c", "categories": ["x"], "missing_left": True},
                2: {"leaf_value": 0.0},
                3: {"leaf_value": 0.5},
            },
        ),
        FeatureManifest(("a", "c"), ("c",)),
        {"c": ["x", "é"]},
    ),
    SERVICE_THRESHOLDS,
)


def make_table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it starts no Python workers."""
    arrow_rows = pa.array(rows, pa.struct(to_arrow_schema(StructType.fromDDL(schema))))
    return spark.createDataFrame(pa.Table.from_struct_array(arrow_rows), schema)


def get_table_schema(table_name: str) -> str:
    """Return the DDL schema string for a training table."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in TRAINING_TABLES[table_name].items()
    )


def make_applications(spark: SparkSession, *overrides: dict[str, Any]) -> DataFrame:
    """Create a DataFrame with one ``APPLICATION`` row per dictionary of column overrides."""
    column_types = TRAINING_TABLES["application_train"]
    column_names = list(
        dict.fromkeys(name for row in (APPLICATION, *overrides) for name in row)
    )
    rows = [
        tuple((APPLICATION | override).get(name) for name in column_names)
        for override in overrides
    ]
    return make_table(
        spark, ", ".join(f"{name} {column_types[name]}" for name in column_names), rows
    )


def make_applicants(spark: SparkSession, *ids: int | None) -> DataFrame:
    """Create a DataFrame with one ``APPLICATION`` row per applicant ID."""
    return make_applications(
        spark, *[{"sk_id_curr": applicant_id} for applicant_id in ids]
    )


def make_history(spark: SparkSession, **rows: Sequence[tuple]) -> HistoryTables:
    """Create history tables from rows keyed by table name. Omitted tables are empty."""
    return HistoryTables(
        *[
            make_table(spark, get_table_schema(name), rows.get(name, []))
            for name in HistoryTables._fields
        ]
    )


def requests(
    spark: SparkSession, payloads: Sequence[str | None], first_id: int = 0
) -> DataFrame:
    """Create a DataFrame of scoring requests with consecutive IDs."""
    return make_table(
        spark,
        "request_id bigint, payload string",
        list(enumerate(payloads, start=first_id)),
    )


def make_synthetic_features(
    spark: SparkSession, size: int = 1500, shuffle_target: bool = False
) -> DataFrame:
    """Generate rows whose default risk depends on a numeric feature, nulls in another, and category code parity."""
    rng = np.random.default_rng(7)
    numeric_values = rng.normal(size=size)
    is_missing = rng.random(size) < 0.3
    group_codes = rng.integers(0, 6, size)
    log_odds = -3.5 + 1.5 * numeric_values + 1.5 * is_missing + 1.5 * (group_codes % 2)
    target = (rng.random(size) < 1 / (1 + np.exp(-log_odds))).astype("int64")
    columns = {
        "sk_id_curr": np.arange(size),
        "target": rng.permutation(target) if shuffle_target else target,
        "number": numeric_values,
        "gappy.value": pa.array(rng.normal(size=size), mask=is_missing),
        "extreme": rng.choice([-np.inf, 0.0, np.inf], size),
        "constant": np.ones(size),
        "empty": pa.nulls(size, pa.float64()),
        "group": [["a", "A", "b ", "", "é", None][code] for code in group_codes],
        "empty_text": pa.nulls(size, pa.string()),
        "flag": is_missing,
    }
    return spark.createDataFrame(pa.table(columns))
