"""Helpers for small JSON documents and directory listings on any Hadoop-compatible file system."""

import json
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def delete_temp_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created during this run and no longer needs."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    file_system.delete(hadoop_path, True)


def write_document(
    spark: SparkSession, path: str, document: dict[str, Any], indent: int | None = 2
) -> None:
    """Write a JSON file, creating parent directories and overwriting any existing file."""
    content = json.dumps(
        document, indent=indent, ensure_ascii=False, allow_nan=False
    ).encode()
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file into a dict."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def try_read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Like ``read_json``, but return None if the file is missing or is invalid JSON, e.g. after a partial write."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def read_json_as_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON file as a single-row DataFrame with the given schema."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass Hadoop's hidden checksum files on local disk, which would make a manually edited file unreadable.
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path
