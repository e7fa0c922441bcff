"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and an odd base for polynomial hashes modulo 2**64.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + np.uint64(HASH_BASE)
    values ^= values >> np.uint64(30)
    values *= np.uint64(_MIX_FIRST)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_SECOND)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` symbols by repeated doubling."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(HASH_BASE, current_width, 2**64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + symbols[current_width:]
            current_width += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_by_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` within each list."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted table, or -1 if it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    positions = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[positions] == values, positions, -1)


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits, so most misses skip the binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        prefix_bits = len(hashes).bit_length() + 4
        self.hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``queries`` and into the set, one entry per matching pair."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, queries[candidates])
        counts = np.searchsorted(self.hashes, queries[candidates], "right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)
