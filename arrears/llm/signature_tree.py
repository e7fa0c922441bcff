"""Similarity self-join of one tile's token sets, using a dual-tree traversal of a signature tree.

Each leaf stores the token bitmap of one set. Each internal node stores the OR of its descendants' bitmaps and
their range of set sizes, which give an upper bound on the overlap between any two sets under a pair of nodes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from arrears.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_WORDS_PER_CHUNK = 2**18


class SimilarPair(NamedTuple):
    """A pair of similar sets, identified by their input indices."""

    one: int
    other: int
    n_common: int
    n_union: int


class _Level(NamedTuple):
    """The nodes at one tree level. ``hidden`` is the maximum number of tokens any one set lost to bit collisions."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    max_shared: np.ndarray
    hidden: np.ndarray
    sides: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        reducers = (
            np.bitwise_or,
            np.minimum,
            np.maximum,
            np.maximum,
            np.maximum,
            np.bitwise_or,
        )
        return _Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """Index for finding pairs of non-empty, sorted ``sets`` with Jaccard similarity of at least ``percent`` / 100.

    ``sides`` gives each set's join side: left (1), right (2) or both (3). A pair needs a set from each side.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], percent: int, sides: np.ndarray
    ) -> None:
        self.sets, self.percent = sets, percent
        sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )

        # Tokens that occur in only one set cannot contribute to an overlap, so leave them out of the bitmaps.
        is_shared = doc_freq[token_ids] > 1
        set_ids = offsets_to_parent_indices(lengths_to_offsets(sizes))[is_shared]
        token_ids = (np.cumsum(doc_freq > 1) - 1)[token_ids[is_shared]]
        n_words = (
            int(min((doc_freq > 1).sum(), _BITS_PER_TOKEN * sizes.mean())) // 64 + 1
        )
        bitmaps = np.zeros((len(sets), n_words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (set_ids, token_ids // 64 % n_words),
            np.uint64(1) << (token_ids % 64).astype(np.uint64),
        )
        n_shared = np.bincount(set_ids, minlength=len(sets))
        n_collisions = n_shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

        # Sets with the same minimum token tend to be similar, so grouping them keeps parent bitmaps sparse.
        min_tokens = np.append(token_ids, -1)[lengths_to_offsets(n_shared)[:-1]]
        self.leaves = np.lexsort([sizes, n_shared, min_tokens])
        leaf_level = _Level(bitmaps, sizes, sizes, n_shared, n_collisions, sides)
        self.levels = [_Level(*(values[self.leaves] for values in leaf_level))]
        while len(self.levels) == 1 or len(self.levels[-1].bitmaps) > 1:
            self.levels.append(self.levels[-1].parents())

    def links(self, components: np.ndarray | None = None) -> Iterator[SimilarPair]:
        """Yield all similar pairs or, given each set's component label, only those needed to merge the components."""
        should_merge = components is not None
        components = (
            components[self.leaves] if should_merge else np.arange(len(self.leaves))
        )
        for leaves_a, leaves_b in self._leaf_pairs(components):
            for leaf_a, leaf_b in zip(leaves_a.tolist(), leaves_b.tolist()):
                if components[leaf_a] != components[leaf_b] and (
                    pair := self._verified(leaf_a, leaf_b)
                ):
                    if should_merge:
                        components[components == components[leaf_b]] = components[
                            leaf_a
                        ]
                    yield pair

    def _leaf_pairs(
        self, components: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate leaf pairs depth-first, so that early component merges prune later node pairs."""
        step = max(
            1, _WORDS_PER_CHUNK // (self.levels[0].bitmaps.shape[1] + 8) // _FAN_OUT**2
        )
        child_a, child_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, nodes_a, nodes_b = stack.pop()
            if height == 0:
                yield nodes_a, nodes_b
                continue
            level = self.levels[height - 1]
            nodes_a = (nodes_a[:, None] * _FAN_OUT + child_a).ravel()
            nodes_b = (nodes_b[:, None] * _FAN_OUT + child_b).ravel()
            is_valid = (nodes_a <= nodes_b) & (nodes_b < len(level.bitmaps))
            nodes_a, nodes_b = nodes_a[is_valid], nodes_b[is_valid]

            starts = np.arange(0, len(components), _FAN_OUT ** (height - 1))
            min_label = np.minimum.reduceat(components, starts)
            max_label = np.maximum.reduceat(components, starts)
            is_eligible = np.minimum(
                min_label[nodes_a], min_label[nodes_b]
            ) < np.maximum(max_label[nodes_a], max_label[nodes_b])
            is_eligible &= level.sides[nodes_a] | level.sides[nodes_b] == 3
            nodes_a, nodes_b = nodes_a[is_eligible], nodes_b[is_eligible]

            is_candidate = self._may_link(level, nodes_a, nodes_b)
            nodes_a, nodes_b = nodes_a[is_candidate], nodes_b[is_candidate]
            stack += [
                (height - 1, nodes_a[i : i + step], nodes_b[i : i + step])
                for i in range(0, len(nodes_a), step)
            ]

    def _may_link(
        self, level: _Level, nodes_a: np.ndarray, nodes_b: np.ndarray
    ) -> np.ndarray:
        overlap = np.bitwise_count(level.bitmaps[nodes_a] & level.bitmaps[nodes_b]).sum(
            axis=1, dtype=np.int64
        )
        overlap += np.minimum(level.hidden[nodes_a], level.hidden[nodes_b])
        overlap = np.minimum(
            overlap, np.minimum(level.max_shared[nodes_a], level.max_shared[nodes_b])
        )
        smaller_size = np.minimum(level.max_size[nodes_a], level.max_size[nodes_b])
        larger_size = np.maximum(level.min_size[nodes_a], level.min_size[nodes_b])
        union = np.maximum(
            level.min_size[nodes_a] + level.min_size[nodes_b] - overlap, larger_size
        )
        return (100 * smaller_size >= self.percent * larger_size) & (
            100 * overlap >= self.percent * union
        )

    def _verified(self, leaf_a: int, leaf_b: int) -> SimilarPair | None:
        idx_a = int(self.leaves[leaf_a])
        idx_b = int(self.leaves[leaf_b])
        n_common = len(
            np.intersect1d(self.sets[idx_a], self.sets[idx_b], assume_unique=True)
        )
        n_union = len(self.sets[idx_a]) + len(self.sets[idx_b]) - n_common
        return (
            SimilarPair(idx_a, idx_b, n_common, n_union)
            if 100 * n_common >= self.percent * n_union
            else None
        )
