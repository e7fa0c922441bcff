"""Running totals and ranks over groups that are too large for one task.

A standard window function processes a whole group in one task. This module instead splits each group
into range buckets and computes running totals within each bucket. Each bucket is then offset by the
sum of the preceding buckets, computed from an aggregate with only one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal

BUCKET = "_bucket"
MAX_BUCKETS = 2**15

_BUCKETS_PER_TASK = 4
_BOUNDS_SAMPLE_FRACTION = 0.05


def choose_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to balance the load across shuffle tasks."""
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(n_tasks * _BUCKETS_PER_TASK, MAX_BUCKETS)


def estimate_quantile_bounds(df: DataFrame, col_name: str) -> list[float]:
    """Estimate equal-frequency bucket boundaries for a numeric column. Estimation error only affects load balance."""
    n_buckets = choose_bucket_count(df.sparkSession)
    sample_df = df.select(col_name).sample(_BOUNDS_SAMPLE_FRACTION, seed=0)
    return sample_df.approxQuantile(
        col_name, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )


def with_range_bucket(
    df: DataFrame, col_name: str, bounds: Sequence[float] | Sequence[str]
) -> DataFrame:
    """Add ``BUCKET``, the number of distinct ``bounds`` less than or equal to the value of ``col_name``.

    Uses a binary search with one projection per step to stay within whole-stage code generation.
    """
    bounds = sorted(set(bounds))
    bounds_array = typed_literal(
        bounds, f"array<{df.schema[col_name].dataType.simpleString()}>"
    )
    value, bucket = F.col(col_name), F.col(BUCKET)
    df = df.withColumn(BUCKET, F.lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate = bucket + 2**power
        df = df.withColumn(
            BUCKET,
            F.when(
                F.try_element_at(bounds_array, candidate) <= value, candidate
            ).otherwise(bucket),
        )
    return df


def with_running_totals(
    df: DataFrame,
    value_cols: Mapping[str, Column],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    unmerged: DataFrame | None = None,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_overall`` for each entry in ``value_cols``.

    Totals are ordered by ``BUCKET`` and then ``order`` within each ``by`` group, including null groups,
    and include the current row. ``BUCKET`` must have bounded cardinality. If ``df`` is an aggregate,
    pass its input as ``unmerged`` so that bucket totals can be computed without a large shuffle.
    """
    source_df = df if unmerged is None else unmerged
    bucket_totals_df = source_df.groupBy(*by, BUCKET).agg(
        *[F.sum(col).alias(name) for name, col in value_cols.items()]
    )

    # These windows process one row per bucket, regardless of group size.
    group_window = Window.partitionBy(*by).orderBy(BUCKET)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = bucket_totals_df.select(
        *by,
        BUCKET,
        F.lit(True).alias("_carried"),
        *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        *[
            F.sum(name).over(full_window).alias(f"{name}_overall")
            for name in value_cols
        ],
    )

    # Insert each offset as the first row of its bucket to avoid a join.
    bucket_window = Window.partitionBy(BUCKET, *by).orderBy(F.desc("_carried"), *order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {name: F.sum(name).over(running_window) for name in value_cols}
    totals |= {
        f"{name}_overall": F.first(f"{name}_overall").over(running_window)
        for name in value_cols
    }
    return (
        df.withColumns({**value_cols, "_carried": F.lit(False)})
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(~F.col("_carried"))
        .drop(BUCKET, "_carried")
    )
