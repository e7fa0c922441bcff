"""A plain-data representation of a boosted-tree model, either trained by this package or loaded from a table."""

import json
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.manifest import FeatureManifest
from arrears.model.traversal import Node, RowBatch, Tree

# Size limit for loading a model from a table or broadcasting it, since every executor holds a full copy.
MAX_MODEL_BYTES = 256 * 1024 * 1024

# Maps the arrays of a row's numeric and categorical values to a result for that row.
RowFunction = Callable[[Column, Column], Column]


def logistic(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of default.

    A row goes left at a split if its value is at most the threshold, is one of the categories, or
    is missing while ``missing_left`` is set. If ``known_categories`` is given, any other category
    is treated as missing.
    """

    trees: tuple[Tree, ...]
    manifest: FeatureManifest
    known_categories: Mapping[str, Sequence[str]] | None = None

    @classmethod
    def from_table(
        cls, df: DataFrame, max_bytes: int = MAX_MODEL_BYTES
    ) -> "TreeEnsemble":
        """Load a model from ``tree_no`` and ``nodes`` columns. Features come from the splits, in code point order."""
        json_df = df.select("tree_no", F.to_json("nodes").alias("nodes"))
        size_bytes = json_df.agg(F.sum(F.octet_length("nodes"))).collect()[0][0] or 0
        _check_size(size_bytes, max_bytes)
        trees = trees_from_nodes(
            json.loads(nodes) for _, nodes in sorted(json_df.collect())
        )
        splits = list(_iter_split_nodes(trees))
        features = sorted({split["feature_name"] for split in splits})
        categorical = sorted(
            {split["feature_name"] for split in splits if "threshold" not in split}
        )
        return cls(trees, FeatureManifest(tuple(features), tuple(categorical)))

    def first(self, n_rounds: int) -> "TreeEnsemble":
        """Return the model truncated to its first ``n_rounds`` trees."""
        return replace(self, trees=self.trees[:n_rounds])

    def probability(self, spark: SparkSession) -> RowFunction:
        """Broadcast the model once and return a reusable scoring function. Null arrays produce a null probability."""
        iter_margins = self._margins(spark)

        @F.arrow_udf("double")
        def tree_margin(numeric: pa.Array, categorical: pa.Array) -> pa.Array:
            is_valid = numeric.is_valid()
            last_margin = deque([np.zeros(is_valid.true_count)], maxlen=1)
            last_margin.extend(
                iter_margins(numeric.filter(is_valid), categorical.filter(is_valid))
            )
            return pc.replace_with_mask(
                pa.nulls(len(numeric), pa.float64()), is_valid, pa.array(last_margin[0])
            )

        return lambda numeric, categorical: logistic(tree_margin(numeric, categorical))

    def probability_in(self, df: DataFrame) -> Column:
        """Return the probability of default for each row of a feature table."""
        return self.probability(df.sparkSession)(*self.manifest.values(df))

    def staged_margins(self, spark: SparkSession, skip: int = 0) -> RowFunction:
        """Return a UDF that computes an array of a row's log-odds after each round, omitting the first ``skip``."""
        iter_margins = self._margins(spark)

        @F.arrow_udf("array<double>")
        def tree_margins(numeric: pa.Array, categorical: pa.Array) -> pa.Array:
            stages = np.column_stack(
                list(islice(iter_margins(numeric, categorical), skip, None))
            )
            return pa.FixedSizeListArray.from_arrays(
                stages.ravel(), stages.shape[1]
            ).cast(pa.list_(pa.float64()))

        return tree_margins

    def on_executors(
        self, spark: SparkSession
    ) -> Callable[[pa.Array, pa.Array], tuple[Sequence[Tree], RowBatch]]:
        """Check the model's size and broadcast it.

        Tasks call the returned function with their feature arrays to get the trees and a ``RowBatch``.
        """
        layout = (
            self.manifest.numeric,
            self._vocabularies(),
            self.known_categories is not None,
        )
        _check_size(len(pickle.dumps((self.trees, layout))), MAX_MODEL_BYTES)
        broadcast_model = spark.sparkContext.broadcast((self.trees, layout))

        def prepare_batch(
            numeric: pa.Array, categorical: pa.Array
        ) -> tuple[Sequence[Tree], RowBatch]:
            trees, layout = broadcast_model.value
            return trees, RowBatch(numeric, categorical, *layout)

        return prepare_batch

    def _margins(
        self, spark: SparkSession
    ) -> Callable[[pa.Array, pa.Array], Iterator[np.ndarray]]:
        prepare_batch = self.on_executors(spark)

        def iter_margins(
            numeric: pa.Array, categorical: pa.Array
        ) -> Iterator[np.ndarray]:
            trees, rows = prepare_batch(numeric, categorical)
            return rows.margins(trees)

        return iter_margins

    def _vocabularies(self) -> dict[str, list[str]]:
        if self.known_categories is not None:
            return {
                name: list(self.known_categories[name])
                for name in self.manifest.categorical
            }
        split_categories: dict[str, set[str]] = {
            name: set() for name in self.manifest.categorical
        }
        for split in _iter_split_nodes(self.trees):
            if "threshold" not in split:
                split_categories[split["feature_name"]].update(split["categories"])
        return {
            name: sorted(categories - {None})
            for name, categories in split_categories.items()
        }


def trees_from_nodes(
    node_lists: Iterable[Iterable[Mapping[str, Any]]],
) -> tuple[Tree, ...]:
    """Build trees from lists of nodes that each have a ``node_no``, dropping null fields."""
    return tuple(
        {
            node["node_no"]: {
                k: v for k, v in node.items() if v is not None and k != "node_no"
            }
            for node in nodes
        }
        for nodes in node_lists
    )


def trees_as_nodes(trees: Iterable[Tree]) -> list[list[Node]]:
    """Convert trees to lists of nodes; the inverse of ``trees_from_nodes``."""
    return [
        [{"node_no": node_no, **node} for node_no, node in sorted(tree.items())]
        for tree in trees
    ]


def _check_size(size_bytes: int, max_bytes: int) -> None:
    if size_bytes > max_bytes:
        raise ValueError(
            f"the trees take {size_bytes} bytes, more than the {max_bytes} that are sent to executors"
        )


def _iter_split_nodes(trees: Iterable[Tree]) -> Iterator[Node]:
    return (
        node for tree in trees for node in tree.values() if "leaf_value" not in node
    )
