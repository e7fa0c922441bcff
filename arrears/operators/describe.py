"""Column profiling for newly loaded tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from arrears.functions.columns import quoted, create_local_dataframe

_COLUMN_SCHEMA = (
    "column_no int, table_name string, column_name string, position int, kind string"
)


def describe_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table in one scan, returning a row per column with its type, null count, and range or total length."""
    columns, stats_dfs = [], []
    for name, df in tables.items():
        # Aggregate all columns in one row; exploding to a row per cell would cost more than the scan itself.
        stats_sql = ", ".join(
            _build_column_stats_sql(field, column_no)
            for column_no, field in enumerate(df.schema, start=len(columns))
        )
        stats_dfs.append(
            df.agg(F.expr(f"array({stats_sql})").alias("figures")).select(
                F.inline("figures")
            )
        )
        for position, field in enumerate(df.schema, start=1):
            metadata = {
                "table_name": name,
                "column_name": field.name,
                "position": position,
                "kind": _classify_column_type(field),
            }
            columns.append({"column_no": len(columns), **metadata})

    profile_df = create_local_dataframe(spark, columns, _COLUMN_SCHEMA).join(
        reduce(DataFrame.union, stats_dfs), "column_no"
    )
    return profile_df.drop("column_no")


def _classify_column_type(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return "boolean" if isinstance(field.dataType, BooleanType) else "text"


def _build_column_stats_sql(field: StructField, column_no: int) -> str:
    """Build the SQL expression that aggregates one column's statistics into a struct."""
    name = quoted(field.name)
    column_type = _classify_column_type(field)
    min_sql, max_sql = (
        (f"min({name})", f"max({name})")
        if column_type == "numeric"
        else ("NULL", "NULL")
    )
    length_sql = f"sum(length({name}))" if column_type == "text" else "NULL"
    return (
        f"struct({column_no} AS column_no, count(*) AS n_rows, count(*) - count({name}) AS n_missing,"
        f" double({min_sql}) AS min_number, double({max_sql}) AS max_number, bigint({length_sql}) AS text_length)"
    )
