"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

_MAX_CODEGEN_COLUMNS = 40


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit ``job`` to a thread pool for each item in order and return the results in the same order.

    Iterative model fitting leaves executors idle between short stages; concurrent jobs use that idle time.
    Every job inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, call, jobs)


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, Any]
) -> SparkSession:
    """Clone a session with SQL config overrides that do not affect jobs in the original session."""
    new_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *conf_overrides.items(),
    ]:
        new_session.conf.set(key, value)
    return new_session


def create_wide_row_session(spark: SparkSession) -> SparkSession:
    """Clone a session with whole-stage code generation disabled for wide rows.

    The JVM is slow to JIT-compile such large generated methods and interprets them for millions of rows first.
    """
    return clone_session(spark, {"spark.sql.codegen.maxFields": _MAX_CODEGEN_COLUMNS})
