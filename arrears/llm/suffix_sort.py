"""Suffix mergesort that uses prefix hashes to compare two suffixes in logarithmic time.

The longest common prefix (LCP) of two suffixes is found by binary search over their polynomial prefix
hashes, and the next symbol determines their order. A hash collision can only overestimate the LCP,
so the result is verified symbol by symbol and the sort is retried with a different base on failure.
"""

from itertools import count

import numpy as np

from arrears.llm.arrays import run_starts

_MODULUS = 2**45 - 55
_FIRST_BASE = 1_000_000_007
_BASE_STEP = 2_654_435_761


def sort_suffixes(
    suffixes: np.ndarray, buckets: np.ndarray, base: int = _FIRST_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each bucket and the LCP length of each entry with its predecessor.

    ``suffixes`` has one suffix per row, truncated or padded to the same length, and ``buckets`` must be
    non-decreasing. The sort is stable. The first entry in each bucket has an LCP of -1.
    """
    non_first_idx = np.flatnonzero(~run_starts(buckets))
    for attempt in count():
        hashed = _HashedSuffixes(suffixes, base + attempt * _BASE_STEP)
        order = _mergesort(hashed, buckets)
        lcp = np.full(len(order), -1)
        lcp[non_first_idx] = hashed.common_extension(
            order[non_first_idx - 1], order[non_first_idx]
        )
        if _is_valid_suffix_order(
            suffixes[order[non_first_idx - 1]],
            suffixes[order[non_first_idx]],
            lcp[non_first_idx],
        ):
            return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self.suffixes = suffixes
        self.depth = suffixes.shape[1]
        powers = np.array(
            [pow(base, exponent, _MODULUS) for exponent in range(self.depth)], np.int64
        )
        terms = suffixes * powers
        self.prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of rows."""
        lcp = np.zeros(len(left), np.int64)
        left = left * self.depth - 1
        right = right * self.depth - 1
        for power in reversed(range(self.depth.bit_length())):
            candidate = np.minimum(lcp + 2**power, self.depth)
            lcp = np.where(
                self.prefix_hashes[left + candidate]
                == self.prefix_hashes[right + candidate],
                candidate,
                lcp,
            )
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` sorts before ``right`` for each pair of rows."""
        mismatch_col = np.minimum(self.common_extension(left, right), self.depth - 1)
        left_symbols = self.suffixes[left, mismatch_col]
        right_symbols = self.suffixes[right, mismatch_col]
        return np.where(
            left_symbols == right_symbols, left < right, left_symbols < right_symbols
        )


def _mergesort(hashed: _HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once, ranking each suffix in its sibling run by binary search."""
    order = np.arange(len(buckets))
    starts = np.searchsorted(buckets, buckets)
    ends = np.searchsorted(buckets, buckets, "right")
    width = 1
    while len(indices := np.flatnonzero(ends - starts > width)):
        run, offset = np.divmod(indices - starts[indices], width)
        sibling_start = np.minimum(starts[indices] + (run ^ 1) * width, ends[indices])
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, ends[indices])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = hashed.precedes(order[middle], order[indices[active]])
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        targets = starts[indices] + (run & ~1) * width + offset + low - sibling_start
        # Hash collisions can map two suffixes to the same target; argsort ensures neither is overwritten.
        order[indices] = order[indices[np.argsort(targets, kind="stable")]]
        width *= 2
    return order


def _is_valid_suffix_order(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    mismatches = previous != current
    rows = np.arange(len(lcp))
    mismatch_col = mismatches.argmax(axis=1)
    exact_lcp = np.where(
        mismatches[rows, mismatch_col], mismatch_col, previous.shape[1]
    )
    return np.array_equal(exact_lcp, lcp) and bool(
        (previous[rows, mismatch_col] <= current[rows, mismatch_col]).all()
    )
