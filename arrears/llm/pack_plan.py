"""Histogram packing by non-negative least squares (Krell et al., 2021).

Enumerates all patterns of a few sizes that fill a window exactly, fits their repeat counts to the size
histogram, and rounds the result. A best-fit pass packs the remaining pieces. The cost depends on
the window size, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

_NEGLIGIBLE_PADDING = 0.01
_TOLERANCE = 1e-9
_STEPS_PER_SIZE = 10


def plan_sequences(histogram: np.ndarray, max_depth: int) -> dict[Pattern, int]:
    """Return the number of sequences to build per packing pattern, using every piece exactly once.

    ``histogram[size]`` counts the pieces of each size from 1 up to the window size, which is its last index.
    A very common size can dominate the fit and use up the short pieces needed to pair with long ones. If padding
    is significant, the fit is rerun with residuals scaled by each size's count, and the plan with fewer
    sequences is returned.
    """
    window = len(histogram) - 1
    patterns = enumerate_packing_patterns(np.flatnonzero(histogram), window, max_depth)
    plans = []
    for weights in (
        np.ones(window + 1),
        1 / np.maximum(histogram / max(histogram.mean(), 1), 1),
    ):
        plans.append(
            _round_plan(
                patterns, solve_repeats(patterns, histogram, weights), histogram
            )
        )
        if plans[-1].total() * window * (
            1 - _NEGLIGIBLE_PADDING
        ) <= histogram @ np.arange(window + 1):
            break
    return dict(+min(plans, key=Counter.total))


def _round_plan(
    patterns: np.ndarray, repeat_counts: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    histogram = histogram.astype(np.int64)
    # The fit may require more pieces than exist. Allocate patterns with long pieces first: they have the fewest options.
    plan: Counter[Pattern] = Counter()
    for pattern_idx in np.flatnonzero(repeat_counts)[::-1]:
        size_counts = Counter(size for size in patterns[pattern_idx].tolist() if size)
        count = min(
            round(repeat_counts[pattern_idx]),
            *(int(histogram[size]) // n for size, n in size_counts.items()),
        )
        for size, n in size_counts.items():
            histogram[size] -= n * count
        plan[tuple(size_counts.elements())] += count
    for pattern, count in _best_fit_decreasing(histogram):
        plan[pattern] += count
    return plan


def enumerate_packing_patterns(
    sizes: np.ndarray, window: int, max_depth: int
) -> np.ndarray:
    """Return all patterns of up to ``max_depth`` sizes that sum to ``window``, each descending and zero-padded."""
    candidate_sizes = np.append(0, sizes)
    patterns = np.zeros((1, 0), np.int64)
    for slots_left in range(max_depth, 0, -1):
        free_space = window - patterns.sum(axis=1, keepdims=True)
        max_size = np.minimum(
            free_space, patterns.min(axis=1, keepdims=True, initial=window)
        )
        pattern_idx, size_idx = np.nonzero(
            (candidate_sizes <= max_size) & (candidate_sizes * slots_left >= free_space)
        )
        patterns = np.column_stack([patterns[pattern_idx], candidate_sizes[size_idx]])
    return patterns


def solve_repeats(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit repeat counts to the histogram by weighted non-negative least squares (Lawson and Hanson, 1974).

    The active-set method selects no more patterns than there are sizes, so the rounding error is small.
    """
    repeat_counts = np.zeros(len(patterns))
    scale = max((weights * histogram).max(), 1)
    solver = _IncrementalLeastSquares(weights * histogram / scale)
    active = np.zeros(0, np.int64)
    coeffs = np.zeros(0)
    for _ in range(_STEPS_PER_SIZE * len(histogram) if len(patterns) else 0):
        gradient = (weights * solver.residual(coeffs))[patterns].sum(axis=1)
        entering_idx = gradient.argmax()
        size_counts = np.bincount(
            patterns[entering_idx], patterns[entering_idx] > 0, len(histogram)
        )
        if gradient[entering_idx] <= _TOLERANCE or not solver.add(
            weights * size_counts
        ):
            break
        active = np.append(active, entering_idx)
        coeffs = np.append(coeffs, 0.0)
        while (target := solver.solution()).min(initial=1.0) <= 0:
            step_sizes = np.where(
                target <= 0, coeffs / np.maximum(coeffs - target, _TOLERANCE**2), np.inf
            )
            leaving_idx = step_sizes.argmin()
            coeffs += step_sizes[leaving_idx] * (target - coeffs)
            solver.remove(leaving_idx)
            active = np.delete(active, leaving_idx)
            coeffs = np.delete(coeffs, leaving_idx)
        coeffs = target
    repeat_counts[active] = coeffs * scale
    return repeat_counts


class _IncrementalLeastSquares:
    """Unconstrained least-squares fit of ``target`` that updates the inverse Gram matrix as columns change."""

    def __init__(self, target: np.ndarray) -> None:
        self._target = target
        self._columns = np.zeros((0, len(target)))
        self._inverse = np.zeros((0, 0))

    def add(self, column: np.ndarray) -> bool:
        """Add a column unless it is linearly dependent on the existing ones, and return whether it was added."""
        dot_products = self._columns @ column
        direction = np.append(self._inverse @ dot_products, -1.0)
        schur_complement = column @ column - dot_products @ direction[:-1]
        if schur_complement <= _TOLERANCE:
            return False
        self._columns = np.vstack([self._columns, column])
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        return True

    def remove(self, index: int) -> None:
        direction = self._inverse[index]
        reduced = self._inverse - np.outer(direction, direction / direction[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        self._columns = np.delete(self._columns, index, 0)

    def solution(self) -> np.ndarray:
        coeffs = self._inverse @ (self._columns @ self._target)
        return coeffs + self._inverse @ (self._columns @ self.residual(coeffs))

    def residual(self, coeffs: np.ndarray) -> np.ndarray:
        return self._target - coeffs @ self._columns


def _best_fit_decreasing(histogram: np.ndarray) -> Iterator[tuple[Pattern, int]]:
    """Run best-fit decreasing on groups of identical sequences, stored as (free space, pattern, count)."""
    window = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[size])
        while n_remaining:
            best_fit_idx = bisect_left(groups, (size,))
            free_space, pattern, count = (
                groups.pop(best_fit_idx)
                if best_fit_idx < len(groups)
                else (window, (), n_remaining)
            )
            per_sequence = min(free_space // size, n_remaining)
            n_filled = min(count, n_remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * size,
                    pattern + (size,) * per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_filled < count:
                insort(groups, (free_space, pattern, count - n_filled))
            n_remaining -= per_sequence * n_filled
    return ((pattern, count) for _, pattern, count in groups)
