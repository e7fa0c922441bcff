"""Read Parquet input tables from a data directory and write job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arrears.concurrency import map_concurrently
from arrears.schema import HistoryTables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> HistoryTables:
    """Read the four history tables."""
    return HistoryTables(
        *map_concurrently(
            spark, lambda name: read_table(spark, data_dir, name), HistoryTables._fields
        )
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame across all cores before expensive per-row work.

    Input with at least one partition per core is returned unchanged, so at most a few megabytes per core are shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting existing data, and return the stored table."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
