"""Helpers for quoting column names, building literals and normalising missing values to null."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Column metadata key that holds the feature name when it differs from the column name.
FEATURE_NAME = "feature_name"


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column whose name may contain special characters."""
    return F.col(quoted(name))


def select_by_name(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns whose names may contain special characters."""
    return rows.select(*map(quoted, names))


def typed_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build a typed array or map literal, sent to the JVM in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    return spark.tvf.inline(typed_literal(rows, f"array<struct<{schema}>>"))


def feature_name(field: StructField) -> str:
    """Return the name that models and scoring requests use for a column."""
    return field.metadata.get(FEATURE_NAME, field.name)


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    NaN propagates through sums, and Spark orders it above all numbers, so it would be returned by ``max``
    and exceed any threshold.
    """
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return rows.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )
