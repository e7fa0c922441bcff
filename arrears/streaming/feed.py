"""Streaming file sources and conventions shared by all streaming jobs.

Each job stores its output table and checkpoint under one ``output_dir``. Restarting with the same
directory resumes from the checkpoint, and every sink skips or overwrites a replayed batch. With a
``trigger`` such as ``"1 minute"`` a job keeps running; without one it processes all available input
and stops. No job uses a watermark, because late data must still be included.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from arrears.concurrency import clone_session


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files with a fixed schema."""

    path: str
    schema: StructType | str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def start(
    writer: DataStreamWriter, output_dir: str, trigger: str | None
) -> StreamingQuery:
    """Start a query from the checkpoint in ``output_dir``."""
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger_options)
        .start()
    )


def create_stateful_session(
    spark: SparkSession, n_state_stores: int | None
) -> SparkSession:
    """Clone the session so that new queries use ``n_state_stores`` state stores, or return it unchanged if unset.

    Spark creates one store per shuffle partition, commits each in every batch even if empty, and never merges them.
    """
    return (
        clone_session(spark, {"spark.sql.shuffle.partitions": n_state_stores})
        if n_state_stores
        else spark
    )
