"""Cross-document passage deduplication using seed-and-extend matching."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrears.llm.arrays import concat_ranges, run_starts
from arrears.llm.repeats import (
    BLOCK_SIZE,
    Matcher,
    Symbols,
    maximal_runs,
    with_repeats_removed,
)
from arrears.llm.spans import SPANS_TYPE, remove_word_spans
from arrears.llm.text import Texts, Words

SEED_WORDS = 16

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = SEED_WORDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Documents are joined on winnowed anchors of ``seed_words`` words, every match is extended word by
    word in both directions, and maximal repeats of at least ``min_words`` are removed. Words are
    split on ASCII whitespace and compared without normalization. ``seed_words`` and ``block_size`` (the
    number of occurrences of an anchor compared together) affect performance only.

    Appends ``n_words``, ``n_removed``, ``removed_spans`` (0-based, half-open word ranges) and
    ``kept_text``, which preserves the original whitespace. Null text is treated as empty. Repeats within a
    document are retained. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    matcher = SeedAndExtend(min_words, seed_words)
    return with_repeats_removed(
        docs,
        [matcher],
        block_size,
        partial(_remove_repeated_words, min_words),
        _RESULT_SCHEMA,
    )


class SeedAndExtend(Matcher):
    """Matcher that extends each occurrence of an anchor against the earliest one and regroups on mismatch.

    A window missing from the earliest occurrence contains the mismatched word that ended the extension,
    as does every other copy of that window. Occurrences with the same mismatch therefore form a
    smaller group with a longer seed, and no other pairs need to be compared.
    """

    keeps_earliest = True

    def symbols(self, column: pa.Array) -> Symbols:
        words = Words.of(Texts.of(column))
        return Symbols(words.hashes(), words.offsets, partial(_join_words, words))

    def exact_symbols(self, column: pa.Array) -> Symbols:
        words = Words.of(Texts.of(column))
        codes = words.strings().dictionary_encode().indices.to_numpy()
        return Symbols(codes, words.offsets, partial(_join_words, words))

    def match(
        self, contexts: np.ndarray, groups: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_valid = (contexts[:, : self.reach + 1] > 0) & (
            contexts[:, self.window - 1 :] > 0
        )
        is_duplicate = np.zeros_like(is_valid)
        n_codes = int(contexts.max()) + 1

        # Each pending entry is one context's range of unresolved windows, identified by their start columns.
        row, low = np.arange(len(contexts)), is_valid.argmax(axis=1)
        high = low + is_valid.sum(axis=1) - 1
        while len(row):
            is_group_start = run_starts(groups)
            earliest = row[is_group_start][np.cumsum(is_group_start) - 1]
            groups, row, low, high, earliest = (
                values[~is_group_start] for values in (groups, row, low, high, earliest)
            )
            left, right = self._extend(contexts[row], contexts[earliest])

            first = np.maximum(low, left + 1)
            last = np.minimum(high, right - self.window)
            n_repeated = np.where(
                ids[earliest] < ids[row], np.maximum(last - first + 1, 0), 0
            )
            is_duplicate[
                np.repeat(row, n_repeated), concat_ranges(first, n_repeated)
            ] = True

            pending_left = np.stack([groups, row, left, low, np.minimum(high, left)])
            pending_right = np.stack(
                [groups, row, right, np.maximum(first, right - self.window + 1), high]
            )
            pending = np.concatenate([pending_left, pending_right], axis=1)
            groups, row, mismatch_col, low, high = pending[:, pending[3] <= pending[4]]
            seed_keys = (
                groups * contexts.shape[1] + mismatch_col
            ) * n_codes + contexts[row, mismatch_col]
            order = np.lexsort([row, seed_keys])
            groups, row, low, high = (
                np.cumsum(run_starts(seed_keys[order])),
                row[order],
                low[order],
                high[order],
            )
        return is_duplicate, is_valid & ~is_duplicate

    def _extend(
        self, contexts: np.ndarray, references: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest mismatch or boundary column before the seed, and the nearest at or after its start."""
        mismatches = np.pad(
            contexts != references, ((0, 0), (1, 1)), constant_values=True
        )
        backward = mismatches[:, self.reach :: -1]
        forward = mismatches[:, self.reach + 1 :]
        return self.reach - 1 - backward.argmax(axis=1), self.reach + forward.argmax(
            axis=1
        )


def _join_words(words: Words, start: int, end: int) -> bytes:
    return b" ".join(words.data[words.starts[start] : words.ends[end - 1]].split())


def _remove_repeated_words(min_words: int, batch: pa.RecordBatch) -> tuple:
    texts = Texts.of(batch["text"])
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    removed_spans = [
        maximal_runs(spans, n, min_words)
        for spans, n in zip(batch["spans"].to_pylist(), n_words.tolist())
    ]
    n_removed = [sum(end - start for start, end in spans) for spans in removed_spans]
    return (
        n_words,
        n_removed,
        removed_spans,
        remove_word_spans(texts, words, removed_spans),
    )
