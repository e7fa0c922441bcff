"""Exact byte-level substring deduplication using sparse suffix arrays."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrears.llm.repeats import (
    BLOCK_SIZE,
    Matcher,
    Symbols,
    maximal_runs,
    with_repeats_removed,
)
from arrears.llm.spans import SPANS_TYPE, Span, merge_spans, split_around_spans
from arrears.llm.substring_dedup import SEED_WORDS, SeedAndExtend
from arrears.llm.suffix_sort import sort_suffixes
from arrears.llm.text import Texts, Words

_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    block_size: int = BLOCK_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, and overlapping occurrences count. Suffixes are sampled
    consistently across equal substrings, bucketed by their first ``min_bytes // 2`` bytes, and mergesorted using
    hash-based comparisons. ``block_size`` (the number of suffixes sorted together) affects performance only.

    A long passage of short words can fall below ``min_bytes``. Set ``min_words`` to also remove the passages that
    ``remove_repeated_passages`` finds in the input; for those, the earliest document keeps its copy.

    Appends ``n_bytes``, ``n_removed``, ``removed_spans`` (merged, 0-based, half-open byte ranges)
    and ``kept_bytes``. A span may split a multi-byte character; ``whole_characters`` drops the rest of that
    character so that ``kept_bytes`` is valid UTF-8. Null text is treated as empty. Ids matter only for ``min_words``,
    so they may be null or non-unique, and a duplicate row counts as another occurrence.
    """
    matchers: list[Matcher] = [SuffixArrays(min_bytes, min_bytes // 2)]
    if min_words is not None:
        matchers.append(SeedAndExtend(min_words, min(SEED_WORDS, min_words // 2)))
    remove_spans = partial(
        _remove_repeated_bytes, min_bytes, min_words, whole_characters
    )
    return with_repeats_removed(
        docs, matchers, block_size, remove_spans, _RESULT_SCHEMA
    )


class SuffixArrays(Matcher):
    """Matcher that sorts sampled suffixes of both the text and the reversed text.

    Suffixes with a common prefix form an interval of a suffix array. Two windows that start the same distance
    before their samples are equal if and only if the samples fall in the same interval in both arrays.
    """

    keeps_earliest = False

    def symbols(self, column: pa.Array) -> Symbols:
        texts = Texts.of(column)
        return Symbols(
            np.frombuffer(texts.data, np.uint8),
            texts.offsets,
            lambda start, end: texts.data[start:end],
        )

    def exact_symbols(self, column: pa.Array) -> Symbols:
        symbols = self.symbols(column)
        return symbols._replace(codes=symbols.codes.astype(np.int16))

    def match(
        self, contexts: np.ndarray, groups: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order, lcp = sort_suffixes(contexts[:, self.reach :], groups)
        reverse_order, reverse_lcp = sort_suffixes(
            contexts[:, self.reach - 1 :: -1], groups
        )
        reverse_rank = np.argsort(reverse_order)[order]

        is_valid = (
            (contexts[:, : self.reach + 1] > 0) & (contexts[:, self.window - 1 :] > 0)
        )[order].T.copy()
        is_duplicate = np.zeros_like(is_valid)
        is_representative = np.zeros_like(is_valid)
        for column in range(self.reach + 1):
            n_before = self.reach - column
            entries = np.flatnonzero(is_valid[column])
            interval = np.cumsum(lcp < self.window - n_before)[entries]
            reverse_interval = np.cumsum(reverse_lcp < n_before)[reverse_rank[entries]]
            windows = np.unique_all(interval * (len(order) + 1) + reverse_interval)
            is_duplicate[column, order[entries]] = (
                windows.counts[windows.inverse_indices] > 1
            )
            is_representative[column, order[entries[windows.indices]]] = True
        return is_duplicate.T.copy(), is_representative.T.copy()


def _iter_passage_byte_spans(
    texts: Texts, matches: list, min_words: int
) -> Iterator[list[Span]]:
    """Yield each text's repeated passages, converted from word spans to byte spans."""
    words = Words.of(texts)
    for spans, offset, start_word, end_word in zip(
        matches, texts.offsets, words.offsets, words.offsets[1:]
    ):
        starts, ends = (
            words.starts[start_word:end_word],
            words.ends[start_word:end_word],
        )
        word_spans = maximal_runs(spans, len(starts), min_words, kind=1)
        yield [
            (int(starts[start] - offset), int(ends[end - 1] - offset))
            for start, end in word_spans
        ]


def _remove_repeated_bytes(
    min_bytes: int, min_words: int | None, whole_characters: bool, batch: pa.RecordBatch
) -> tuple:
    texts = Texts.of(batch["text"])
    matches = batch["spans"].to_pylist()
    kept_bytes = texts.each()
    n_bytes = [len(text) for text in kept_bytes]
    removed_spans = [
        maximal_runs(spans, n, min_bytes) for spans, n in zip(matches, n_bytes)
    ]
    if min_words is not None:
        removed_spans = [
            merge_spans(spans + passage_spans)
            for spans, passage_spans in zip(
                removed_spans, _iter_passage_byte_spans(texts, matches, min_words)
            )
        ]
    for row, spans in enumerate(removed_spans):
        if spans:
            parts = split_around_spans(kept_bytes[row], spans)
            kept_bytes[row] = b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )
    return (
        n_bytes,
        [sum(end - start for start, end in spans) for spans in removed_spans],
        removed_spans,
        kept_bytes,
    )
