"""Score explanations: each feature's Shapley contribution to the log-odds of default."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal
from arrears.model.shapley import add_contributions, count_node_visits, expected_value
from arrears.model.trees import TreeEnsemble

_ROWS_PER_BATCH = 2**14


def compute_node_weights(model: TreeEnsemble, features: DataFrame) -> DataFrame:
    """Return ``tree_no``, ``node_no`` and ``weight`` for each non-root node.

    The weight is the fraction of the parent's rows that reach the node, or 0.5 if no rows reach the parent.
    """
    prepare_batch = model.on_executors(features.sparkSession)

    def count_partition_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            trees, rows = prepare_batch(*batch.columns)
            visits = [count_node_visits(tree, rows) for tree in trees]
            nodes = [
                (tree_no, node_no)
                for tree_no, tree_visits in enumerate(visits)
                for node_no in tree_visits
                if node_no > 1
            ]
            counts = np.array(
                [
                    [visits[tree_no][node_no >> shift] for tree_no, node_no in nodes]
                    for shift in (0, 1)
                ],
                np.int64,
            )
            totals = counts if totals is None else totals + counts
        if totals is not None:
            columns = [*np.array(nodes, np.int64).reshape(-1, 2).T, *totals]
            yield pa.record_batch(columns, ["tree_no", "node_no", "n", "of"])

    visits_df = features.select(*model.manifest.values(features)).toDF(
        "numeric", "categorical"
    )
    visits_df = visits_df.mapInArrow(
        count_partition_visits, "tree_no long, node_no long, n long, of long"
    )
    weight = F.coalesce(F.try_divide(F.sum("n"), F.sum("of")), F.lit(0.5))
    return visits_df.groupBy("tree_no", "node_no").agg(weight.alias("weight"))


def with_explanations(
    features: DataFrame, model: TreeEnsemble, weights: DataFrame
) -> DataFrame:
    """Append ``base_value`` and per-feature ``contributions``, which sum to the margin, without a shuffle."""
    node_weights = {
        (row["tree_no"], row["node_no"]): row["weight"]
        for row in weights.toArrow().to_pylist()
    }
    weighted_trees = tuple(
        {
            node_no: node | {"weight": node_weights.get((tree_no, node_no), 0.5)}
            for node_no, node in tree.items()
        }
        for tree_no, tree in enumerate(model.trees)
    )
    prepare_batch = replace(model, trees=weighted_trees).on_executors(
        features.sparkSession
    )
    names = model.manifest.features

    @F.arrow_udf("array<double>")
    def shapley_values(numeric: pa.Array, categorical: pa.Array) -> pa.Array:
        values = np.zeros((len(names), len(numeric)))
        for start in range(0, len(numeric), _ROWS_PER_BATCH):
            batch_slice = slice(start, start + _ROWS_PER_BATCH)
            trees, rows = prepare_batch(numeric[batch_slice], categorical[batch_slice])
            contributions = dict(zip(names, values[:, batch_slice], strict=True))
            for tree in trees:
                add_contributions(tree, rows, contributions)
        return pa.ListArray.from_arrays(
            np.arange(len(numeric) + 1) * len(names), values.T.ravel()
        )

    values = shapley_values(*model.manifest.values(features)).alias("contribution")
    named_values = F.arrays_zip(
        typed_literal(names, "array<string>").alias("feature_name"), values
    )
    return features.withColumns(
        {
            "base_value": F.lit(sum(map(expected_value, weighted_trees), 0.0)),
            "contributions": named_values,
        }
    )
