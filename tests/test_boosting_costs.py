"""Tests for optimizations that reduce the cost of model training."""

import platform
import re
import resource

import numpy as np
import pyarrow as pa
import pytest

from arrears.features.table import feature_table
from arrears.model.traversal import RowBatch
from arrears.sources.tables import read_history, read_table
from tests.support import session_settings


def test_training_table_join_codegen_stays_within_jit_limit(spark, tiny_dir, capsys):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        applications = read_table(spark, tiny_dir, "application_train")
        feature_table(
            applications, read_history(spark, tiny_dir), unique_ids=True
        ).explain("codegen")
    # The JVM does not JIT-compile methods whose bytecode exceeds this size.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_categories_are_encoded_as_indices_once_per_batch():
    numeric = pa.array([[]] * 4, pa.list_(pa.float64()))
    categorical = pa.array([["a"], ["b"], ["new"], [None]])
    batch = RowBatch(
        numeric, categorical, [], {"kind": ["a", "b"]}, unknown_is_missing=False
    )
    split = {"feature_name": "kind", "categories": ["b"], "missing_left": True}
    assert batch.goes_left(split).tolist() == [False, True, False, True]
    assert batch._columns["kind"].dtype == np.intp and batch._columns["kind"].min() == 0
