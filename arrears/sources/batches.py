"""Parquet tables written in numbered batches, which makes replaying a batch idempotent.

Each batch has its own directory and becomes visible only once committed, so write cost scales with
batch size rather than table size. Batches are periodically compacted into a snapshot to keep reads
fast. Directories numbered below the latest snapshot are no longer read. Each log instance retains
the last two snapshots it wrote so that in-flight reads can finish.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.operators.joins import filter_by_keys
from arrears.sources import files

BATCH = "batch"
SNAPSHOT_INTERVAL = 16

_SNAPSHOT = "snapshot"


class BatchLog:
    """An append-only log of batches; ``merge`` can compact the rows whenever a snapshot is taken.

    If an integer ``key`` column is given, each file is sorted by it so that ``lookup`` can skip irrelevant pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._key = key
        self._own_snapshots: list[str] = []

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``batch_id``, overwriting any earlier attempt, and return the stored rows."""
        batch_dir = self._folder(BATCH, batch_id)
        self._write_with_marker(df, batch_dir)
        if len(self._live_folders()) > self._snapshot_every:
            self._take_snapshot(self._folder(_SNAPSHOT, batch_id))
        return self._spark.read.schema(df.schema).parquet(batch_dir)

    def read(self) -> DataFrame:
        """Read all committed batches. Columns missing from a batch are filled with null."""
        return self._read(self._live_folders())

    def lookup(self, keys: DataFrame | None) -> DataFrame:
        """Return rows whose key is in the single-column DataFrame ``keys``, or all rows if ``keys`` is None."""
        return (
            self.read()
            if keys is None
            else filter_by_keys(self.read(), keys, self._key)
        )

    def has(self, batch_id: int) -> bool:
        """Return whether batch ``batch_id`` is committed."""
        return self._is_complete(BATCH, batch_id)

    def last(self) -> int | None:
        """Return the highest committed batch ID, or None if there is none."""
        return self._newest(BATCH)

    def _take_snapshot(self, snapshot_dir: str) -> None:
        merged_df = self._merge(self.read())
        self._write_with_marker(
            merged_df.repartitionByRange(self._key) if self._key else merged_df,
            snapshot_dir,
        )
        self._own_snapshots.append(snapshot_dir)
        if len(self._own_snapshots) > 2:
            files.delete_temp_folder(self._spark, self._own_snapshots.pop(0))

    def _write_with_marker(self, df: DataFrame, path: str) -> None:
        writer = (df.sortWithinPartitions(self._key) if self._key else df).write.mode(
            "overwrite"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )

    def _live_folders(self) -> list[str]:
        snapshot_id = self._newest(_SNAPSHOT)
        newer_batch_ids = [
            n
            for n in self._numbers(BATCH)
            if (snapshot_id is None or n > snapshot_id) and self.has(n)
        ]
        snapshot_dirs = (
            [] if snapshot_id is None else [self._folder(_SNAPSHOT, snapshot_id)]
        )
        return snapshot_dirs + [
            self._folder(BATCH, batch_id) for batch_id in newer_batch_ids
        ]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"{self._path} holds no complete batch")
        return self._spark.read.parquet(*paths, mergeSchema=True)

    def _newest(self, prefix: str) -> int | None:
        return next(
            (
                n
                for n in reversed(self._numbers(prefix))
                if self._is_complete(prefix, n)
            ),
            None,
        )

    def _numbers(self, prefix: str) -> list[int]:
        names = files.list_child_names(self._spark, self._path)
        return sorted(
            int(name.removeprefix(f"{prefix}-"))
            for name in names
            if name.startswith(f"{prefix}-")
        )

    def _is_complete(self, prefix: str, batch_id: int) -> bool:
        return files.exists(self._spark, f"{self._folder(prefix, batch_id)}/_SUCCESS")

    def _folder(self, prefix: str, batch_id: int) -> str:
        return f"{self._path}/{prefix}-{batch_id}"


class UpsertTable(BatchLog):
    """A batch log that exposes the latest row per key, including null keys. The ``BATCH`` column holds its batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        super().__init__(spark, path, snapshot_every=snapshot_every)
        self._keys = list(keys)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must not contain duplicate keys."""
        return super().write(
            batch_id, df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Only updates are ranked; the large base data is anti-joined against them."""
        paths = self._live_folders()
        all_versions_df = self._read(paths)
        if len(paths) == 1:
            return all_versions_df
        reader = self._spark.read.schema(all_versions_df.schema)
        base_df = reader.parquet(paths[0])
        updates_df = reader.parquet(*paths[1:])
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(BATCH))
        )
        latest_df = (
            updates_df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self._keys
        ]
        return latest_df.unionByName(
            base_df.alias("old").join(updates_df.alias("new"), join_condition, "anti")
        )
