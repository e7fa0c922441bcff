"""Exact Shapley values of a tree's features, computed per batch of rows on the executors.

In the cooperative game, a split on a known feature follows the row's branch, and any other split averages
its children by weight. If every feature is known with probability t, the probability of reaching a leaf is a
product of one linear factor per feature, and a feature's Shapley value is the integral over t of the partial
derivative with respect to that feature (Owen, 1972). The integrand is a low-degree polynomial, so
Gauss-Legendre quadrature is exact.

A leaf's contribution to a row depends only on the row's decisions at the splits above that leaf. Rows are
therefore grouped by decision pattern, and the integrals are evaluated once per pattern.
"""

import sys
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss
from pyspark import cloudpickle

from arrears.model.traversal import RowBatch, Tree

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this count, evaluating every pattern is cheaper than finding the ones that occur.
_SMALL_PATTERN_COUNT = 128


class _DecisionPath(NamedTuple):
    """The path from the root to a node, with per-feature ``weights`` and one array column per decision pattern."""

    weights: dict[str, float]
    followed: np.ndarray
    chance: np.ndarray


def count_node_visits(tree: Tree, rows: RowBatch) -> dict[int, int]:
    """Count the rows that reach each node."""
    masks = {1: np.ones(rows.size, bool)}
    for number in sorted(tree):
        if "leaf_value" not in tree[number]:
            goes_left = rows.goes_left(tree[number])
            masks[2 * number], masks[2 * number + 1] = (
                masks[number] & goes_left,
                masks[number] & ~goes_left,
            )
    return {number: np.count_nonzero(mask) for number, mask in masks.items()}


def expected_value(tree: Tree, number: int = 1) -> float:
    """Return the tree's expected output when no feature is known. Nodes must have a ``weight``."""
    if "leaf_value" in tree[number]:
        return tree[number]["leaf_value"]
    return sum(
        tree[child]["weight"] * expected_value(tree, child)
        for child in (2 * number, 2 * number + 1)
    )


def add_contributions(
    tree: Tree, rows: RowBatch, contributions: Mapping[str, np.ndarray]
) -> None:
    """Add the tree's per-feature Shapley values to ``contributions`` in place. Nodes must have a ``weight``."""
    quad_points, quad_weights = leggauss(max(tree).bit_length() // 2 or 1)
    p_known = (quad_points[:, None] + 1) / 2

    def visit(
        number: int, pattern_ids: np.ndarray, path: _DecisionPath, pending: np.ndarray
    ) -> None:
        """Accumulate the contributions of a subtree.

        ``pending`` holds the contributions of shallower leaves by feature and pattern. They are added
        to the per-row totals at the last split of a path.
        """
        feature, (weights, followed, p_reach) = tree[number]["feature_name"], path
        if feature not in weights:
            weights = weights | {feature: 1.0}
            zero_row = np.zeros((1, pending.shape[1]), bool)
            followed, pending = np.concatenate([followed, ~zero_row]), np.concatenate(
                [pending, zero_row]
            )
        pattern_ids, parent_ids, goes_left = _split_patterns(
            pattern_ids, pending.shape[1], rows.goes_left(tree[number])
        )
        followed, p_reach, pending = (
            array.take(parent_ids, axis=1) for array in (followed, p_reach, pending)
        )
        feature_index = list(weights).index(feature)
        child_paths = {}
        # Divide out the feature's factor, which is replaced below. Where it is zero, so is the reach probability.
        factor = p_known * followed[feature_index] + (1 - p_known) * weights[feature]
        np.divide(p_reach, factor, out=p_reach, where=factor > 0)

        for child, branch_mask in (
            (2 * number, goes_left),
            (2 * number + 1, ~goes_left),
        ):
            child_followed = followed.copy()
            weight = weights[feature] * tree[child]["weight"]
            child_followed[feature_index] &= branch_mask
            child_path = _DecisionPath(
                weights | {feature: weight},
                child_followed,
                p_reach
                * (p_known * child_followed[feature_index] + (1 - p_known) * weight),
            )
            if "leaf_value" in tree[child]:
                pending += tree[child]["leaf_value"] * _compute_path_integrals(
                    child_path, p_known
                )
            else:
                child_paths[child] = child_path
        for child, child_path in child_paths.items():
            visit(child, pattern_ids, child_path, pending)
            pending = np.zeros_like(pending)
        if not child_paths:
            for name, values in zip(weights, pending, strict=True):
                np.add(
                    contributions[name],
                    values.take(pattern_ids, mode="clip"),
                    out=contributions[name],
                )

    if "leaf_value" not in tree[1]:
        visit(
            1,
            np.zeros(rows.size, np.intp),
            _DecisionPath({}, np.ones((0, 1), bool), quad_weights[:, None] / 2),
            np.zeros((0, 1)),
        )


def _split_patterns(
    pattern_ids: np.ndarray, n_patterns: int, goes_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's pattern id after another split, plus each new pattern's parent id and whether it goes left."""
    pattern_ids = pattern_ids + pattern_ids + goes_left
    candidates = np.arange(2 * n_patterns)
    if len(candidates) > _SMALL_PATTERN_COUNT:
        is_observed = np.zeros(len(candidates), bool)
        is_observed[pattern_ids] = True
        pattern_ids = (np.cumsum(is_observed) - 1).take(pattern_ids, mode="clip")
        candidates = candidates[is_observed]
    return pattern_ids, candidates // 2, candidates % 2 == 1


def _compute_path_integrals(path: _DecisionPath, p_known: np.ndarray) -> np.ndarray:
    """Integrate the partial derivative of the path's reach probability for each feature and pattern."""
    weights = np.array(list(path.weights.values()))
    slopes = (1 - weights) / (p_known + (1 - p_known) * weights)
    followed_integrals = (slopes[:, :, None] * path.chance[:, None]).sum(axis=0)
    return np.where(
        path.followed, followed_integrals, (path.chance / (p_known - 1)).sum(axis=0)
    )
