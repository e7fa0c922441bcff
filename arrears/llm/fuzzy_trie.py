"""Fuzzy lexicon lookup that intersects the Levenshtein automata of a batch of words with a trie.

A word's automaton accepts every string within ``MAX_EDITS`` edits of it. Its state holds one bitset per
edit count, marking the word's prefixes that match the input so far (Wu and Manber, 1992). The traversal
feeds each trie edge to all active automata and prunes a branch when none remain active.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np

MAX_EDITS = 2
MAX_TERM_LENGTH = 48
ANY_ENDING = "*"

_STATE_BITS = 64


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``. Short terms allow fewer edits to limit false positives."""
    length = len(term.removesuffix(ANY_ENDING))
    return min(MAX_EDITS, length // (6 if term.endswith(ANY_ENDING) else 4))


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    max_edits: int = 0


class LexiconTrie:
    """A trie of terms up to ``MAX_TERM_LENGTH`` characters long. Terms ending in ``ANY_ENDING`` match as prefixes."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms, self._root = list(terms), _Node()
        for term_idx, term in enumerate(terms):
            literal = term.removesuffix(ANY_ENDING)
            if not 0 < len(literal) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"the term {term!r} must have 1 to {MAX_TERM_LENGTH} characters"
                )
            node = self._root
            for character in literal:
                node = node.children.setdefault(character, _Node())
                node.max_edits = max(node.max_edits, allowed_edits(term))
            node.terms.append(term_idx)

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return the fuzzy matches as an array with three rows: word index, term index and edit distance."""
        codepoints = (
            np.array(words, f"U{_STATE_BITS}")
            .view(np.uint32)
            .reshape(len(words), _STATE_BITS)
        )
        lengths = np.minimum([len(word) for word in words], _STATE_BITS - 1).astype(
            np.uint64
        )
        full_word_mask = np.uint64(1) << lengths
        prefix_mask = full_word_mask | (full_word_mask - np.uint64(1))

        @cache
        def get_char_mask(character: str) -> np.ndarray:
            return (
                np.packbits(codepoints == ord(character), axis=1, bitorder="little")
                .view("<u8")
                .ravel()
                << 1
            )

        results = [np.zeros((3, 0), np.int64)]
        initial_state = np.stack(
            [
                prefix_mask & np.uint64(2 ** (edits + 1) - 1)
                for edits in range(MAX_EDITS + 1)
            ]
        )
        stack = [(self._root, np.arange(len(words)), initial_state)]
        while stack:
            node, active, state = stack.pop()
            for term_idx in node.terms:
                term = self.terms[term_idx]
                accept_mask = (
                    prefix_mask if term.endswith(ANY_ENDING) else full_word_mask
                )[active]
                accepts = state[: allowed_edits(term) + 1] & accept_mask > 0
                hits = np.flatnonzero(accepts[-1])
                results.append(
                    np.stack(
                        [
                            active[hits],
                            np.full(len(hits), term_idx),
                            accepts[:, hits].argmax(axis=0),
                        ]
                    )
                )
            for character, child in node.children.items():
                next_state = _advance_state(
                    state[: child.max_edits + 1], get_char_mask(character)[active]
                )
                if len(still_active := np.flatnonzero(next_state[-1])):
                    stack.append(
                        (child, active[still_active], next_state[:, still_active])
                    )
        return np.concatenate(results, axis=1)


def _advance_state(state: np.ndarray, char_mask: np.ndarray) -> np.ndarray:
    """Advance the automata by one character. A match is free; an insertion, substitution or deletion costs one edit."""
    next_state = state << 1 & char_mask
    for edits in range(1, len(state)):
        next_state[edits] |= (
            state[edits - 1] | (state[edits - 1] | next_state[edits - 1]) << 1
        )
    return next_state
