"""Temporary directories and checkpoints on shared storage that survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from arrears.sources.files import qualify_path, delete_temp_folder

_VERSIONS_PER_CHECKPOINT = 8


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the cluster names in ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="arrears-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid4().hex}"


@contextmanager
def mounted_folder(spark: SparkSession, label: str) -> Iterator[str | None]:
    """Yield a ``new_temp_path`` as a local file system path, and delete it when the ``with`` block exits.

    Yields None if the shared storage is not a mounted file system, e.g. HDFS or an object store.
    """
    temp_uri = qualify_path(spark, new_temp_path(spark, label))
    scheme, _, path = temp_uri.partition(":")
    if scheme != "file" or path.startswith("//"):
        yield None
        return
    try:
        yield path
    finally:
        delete_temp_folder(spark, temp_uri)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage for the rest of the session."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


class RollingCache:
    """Caches the state of an algorithm with many short iterations on the executors until the ``with`` block exits.

    Each version is materialized lazily by the first job that reads it, so caching adds no extra job. The state
    is also periodically checkpointed to shared storage, from which Spark recomputes partitions after executor loss.
    """

    def __init__(self, spark: SparkSession) -> None:
        get_checkpoint_root(spark)
        self._spark, self._n_versions = spark, 0
        self._cached: list[RDD] = []
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def advance(self, state: RDD) -> RDD:
        """Persist ``state``. It must derive from the previously returned RDD, which must already be materialized."""
        self._release(keep=1)
        # Records are already pickled; a serialized storage level would deserialize them again for every job.
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._n_versions += 1
        if self._n_versions % _VERSIONS_PER_CHECKPOINT == 0:
            state.checkpoint()
        return state

    def _release(self, keep: int) -> None:
        if self._cached and self._cached[-1].isCheckpointed():
            self._folders.append(self._cached[-1].getCheckpointFile())
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._folders) > keep:
            delete_temp_folder(self._spark, self._folders.pop(0))
