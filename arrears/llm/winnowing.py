"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select anchors that identical windows are guaranteed to share.

Each window selects the seed (k-gram) with the minimum hash among those it contains. The selection
depends only on the window's content, and adjacent windows usually select the same seed.
"""

from typing import NamedTuple

import numpy as np

from arrears.llm.arrays import HASH_BASE, distinct, rolling_hashes

_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """Selected seeds. ``start`` and ``end`` bound an anchor's context: the span of the windows that selected it."""

    text: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seed_hash: np.ndarray
    context_hash: np.ndarray


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, window_size: int, seed_length: int
) -> Anchors:
    """Select anchors from concatenated texts. Each window of a text belongs to exactly one context."""
    seeds_per_window = window_size - seed_length + 1
    n_windows = len(symbols) - window_size + 1
    text_boundaries = np.concatenate([offsets, offsets - window_size + 1])
    anchor_chunks = [np.zeros((len(Anchors._fields), 0), np.int64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_size = min(_WINDOWS_PER_CHUNK, n_windows - chunk_start)
        hashes = rolling_hashes(
            symbols[chunk_start : chunk_start + chunk_size + window_size - 1],
            seed_length,
        ) * np.uint64(HASH_BASE)
        priorities = hashes & ~_POSITION_MASK
        minima = _sliding_minimum(
            priorities | np.arange(len(hashes), dtype=np.uint64), seeds_per_window
        )

        change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        boundaries = distinct(
            np.concatenate(
                [change_points, np.clip(text_boundaries - chunk_start, 0, chunk_size)]
            )
        )
        text_idx = np.searchsorted(offsets, chunk_start + boundaries[:-1], "right") - 1
        in_bounds = chunk_start + boundaries[:-1] + window_size <= offsets[text_idx + 1]
        first_window = boundaries[:-1][in_bounds]
        last_window = boundaries[1:][in_bounds] - 1

        position = (minima[first_window] & _POSITION_MASK).view(np.int64)
        prefix_sums = np.cumsum(hashes ^ (priorities >> np.uint64(32))).view(np.int64)
        hashes = hashes.view(np.int64)
        context_hash = (
            prefix_sums[last_window + seeds_per_window - 1]
            - prefix_sums[first_window]
            + hashes[first_window]
        )
        anchor_offsets = (
            chunk_start + position,
            chunk_start + first_window,
            chunk_start + last_window + window_size,
        )
        anchor_chunks.append(
            np.stack(
                [text_idx[in_bounds], *anchor_offsets, hashes[position], context_hash]
            )
        )
    return Anchors(*np.concatenate(anchor_chunks, axis=1))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
