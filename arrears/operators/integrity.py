"""Referential integrity checks between child and parent tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import column, nan_to_null


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).dropna().distinct()


def build_integrity_report(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return a one-row report of null keys, orphan rows, duplicate rows and key skew in the child table.

    Rows are aggregated by all columns and then by key, so only one row per key is joined to the parent table.
    """
    key_counts = (
        nan_to_null(child_df)
        .groupBy(*map(column, child_df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .join(
            get_distinct_keys(parent_df, key).withColumn("has_parent", F.lit(True)),
            key,
            "left",
        )
    )
    n_rows = F.col("rows")
    has_key = F.col(key).isNotNull()
    metrics: dict[str, Column] = {
        "n_rows": F.sum(n_rows),
        "n_null_key": F.sum(F.when(~has_key, n_rows)),
        "n_orphan_rows": F.sum(F.when(has_key & F.col("has_parent").isNull(), n_rows)),
        "n_keys": F.count(key),
        "max_rows_per_key": F.max(F.when(has_key, n_rows)),
        "n_repeated_rows": F.sum(n_rows - F.col("distinct_rows")),
    }
    return key_counts.agg(
        *[F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()]
    )
