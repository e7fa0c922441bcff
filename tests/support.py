"""Result comparison helpers and brute-force reference implementations of metrics and tree scoring."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dictionary indexed by ``key``, asserting that the key is unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly conclude that a column has none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: DataFrame | Sequence[Mapping]
) -> None:
    """Assert that rows match in any order, tolerating floating-point differences from summation order."""
    actual, expected = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert got.keys() == wanted.keys()
        differences = {
            name: (got[name], wanted[name])
            for name in got
            if not _is_close(got[name], wanted[name])
        }
        assert not differences, got


def _is_close(got: Any, wanted: Any) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.7g}" for value in values if isinstance(value, float)
    ]


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    is_positive = np.array(labels) == 1
    scores = np.array(scores)
    positives = scores[is_positive, None]
    negatives = scores[~is_positive]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute average precision, using each positive example's score as a threshold."""
    is_positive, scores = np.array(labels) == 1, np.array(scores)
    if is_positive.all() or not is_positive.any():
        return None
    return float(
        np.mean([is_positive[scores >= score].mean() for score in scores[is_positive]])
    )


def predict_reference(
    trees: Sequence[Mapping[int, Mapping]], row: Mapping[str, Any]
) -> float:
    """Predict the probability for one row by traversing each tree node by node."""
    margin = 0.0
    for tree in trees:
        node_id = 1
        while "leaf_value" not in (node := tree[node_id]):
            value = row[node["feature_name"]]
            if value is None or (isinstance(value, float) and math.isnan(value)):
                goes_left = node["missing_left"]
            else:
                goes_left = (
                    value <= node["threshold"]
                    if "threshold" in node
                    else value in node["categories"]
                )
            node_id = 2 * node_id + (not goes_left)
        margin += node["leaf_value"]
    return 1 / (1 + math.exp(-margin))
