"""Vectorized decision tree evaluation over Arrow batches on the executors.

An ensemble of a thousand trees is too large for JVM code generation. Instead, each split is one vectorized
comparison over the whole batch, and leaves are selected with byte arithmetic rather than a branch per row.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf has a leaf_value. A split has a feature_name, missing_left, and a threshold or categories.
Node = dict[str, Any]
# Nodes keyed by number: the root is 1, and node n has the children 2n (left) and 2n + 1 (right).
Tree = dict[int, Node]

_MISSING, _OTHER = -1, -2


class RowBatch:
    """The features of a batch of rows in columnar layout.

    ``vocabularies`` lists the known categories of each categorical feature, in the order of
    ``categorical``. An unknown value is treated as missing if ``unknown_is_missing`` is set, and
    otherwise matches no category.
    """

    def __init__(
        self,
        numeric: pa.ListArray,
        categorical: pa.ListArray,
        numeric_names: Sequence[str],
        vocabularies: Mapping[str, Sequence[str]],
        unknown_is_missing: bool,
    ) -> None:
        self.size = len(numeric)
        numeric_matrix = (
            numeric.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(self.size, len(numeric_names))
        )
        self._columns = dict(
            zip(numeric_names, np.ascontiguousarray(numeric_matrix.T), strict=True)
        )
        self._codes = {
            name: {value: code for code, value in enumerate(vocab)}
            for name, vocab in vocabularies.items()
        }
        for position, (name, vocab) in enumerate(vocabularies.items()):
            values = pc.list_element(categorical, position)
            fallback_codes = pc.if_else(
                pc.or_(values.is_null(), unknown_is_missing), _MISSING, _OTHER
            )
            codes = pc.coalesce(
                pc.index_in(values, pa.array(vocab, values.type)), fallback_codes
            ).to_numpy()
            # Convert to non-negative intp indices once, rather than at every split on this feature.
            self._columns[name] = codes.astype(np.intp) % (len(vocab) + 2)

    def margins(
        self, trees: Sequence[Tree], base_margin: np.ndarray | float = 0.0
    ) -> Iterator[np.ndarray]:
        """Yield the cumulative margin after each tree, starting from ``base_margin``."""
        margin = np.zeros(self.size) + base_margin
        for tree in trees:
            leaf_values: list[float] = []
            leaf_indices = self._leaf_numbers(
                tree, 1, leaf_values, np.min_scalar_type(len(tree)).type
            )
            margin = margin + np.array(leaf_values).take(leaf_indices)
            yield margin

    def _leaf_numbers(
        self, tree: Tree, node_no: int, leaf_values: list[float], index_type: type
    ) -> np.ndarray:
        """Append the leaves under ``node_no`` to ``leaf_values`` and return the index of the leaf each row reaches."""
        node = tree[node_no]
        if "leaf_value" in node:
            leaf_values.append(node["leaf_value"])
            return index_type(len(leaf_values) - 1)
        left = self._leaf_numbers(tree, 2 * node_no, leaf_values, index_type)
        right = self._leaf_numbers(tree, 2 * node_no + 1, leaf_values, index_type)
        return right - self.goes_left(node).view(np.uint8) * (right - left)

    def goes_left(self, node: Node) -> np.ndarray:
        """Return a boolean mask of the rows that take the left branch of a split."""
        values = self._columns[node["feature_name"]]
        if "threshold" in node:
            # Missing numeric values are NaN, for which both comparisons are false.
            return (
                ~(values > node["threshold"])
                if node["missing_left"]
                else values <= node["threshold"]
            )
        codes = self._codes[node["feature_name"]]
        left_by_code = np.zeros(len(codes) + 2, dtype=bool)
        left_by_code[
            [codes[category] for category in node["categories"] if category in codes]
        ] = True
        left_by_code[_MISSING] = node["missing_left"]
        return left_by_code.take(values)
