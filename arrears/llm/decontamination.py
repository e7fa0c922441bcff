"""Detect and remove benchmark contamination in training documents using a broadcast index of word n-grams."""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.arrays import (
    HashSet,
    distinct,
    concat_ranges,
    run_starts,
    rolling_hashes,
)
from arrears.llm.batches import (
    append_columns,
    broadcast,
    materialize,
    make_unique_column_name,
)
from arrears.llm.spans import SPANS_TYPE, Span, merge_spans, remove_word_spans
from arrears.llm.text import Texts, Words

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 2**23

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark the words in each document that belong to a ``window``-word n-gram shared with a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Items shorter than ``window`` must match in full, and items
    with no words or null text never match. Every hash match is verified word by word.

    Appends ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions, end exclusive), ``item_ids``
    (distinct ids of the matched items, sorted as strings; items with a null id match but are not listed) and
    ``contaminated`` (true if at least one word and at least ``min_hit_percent`` percent of all words match).

    The documents are not shuffled. A benchmark with more than ``max_broadcast_bytes`` of text is split
    into shards of about that size, which are broadcast and matched one at a time.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = ceil(total_bytes / max_broadcast_bytes)
    previous_hits = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).distinct()
        index = broadcast(
            docs.sparkSession, _BenchmarkIndex(shard_items.toArrow(), window)
        )
        docs = append_columns(
            docs, partial(_mark_hits, index), _CONTAMINATION_SCHEMA, previous_hits
        )
        previous_hits = {name: F.col(name) for name in previous_hits}
        if shard < n_shards - 1:
            docs = materialize(docs, "benchmark-hits")
            index.unpersist()
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` flags with the given options, leaving the rest unchanged."""
    marked = mark_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    return marked.filter(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every span found by ``mark_contamination`` from ``text``, keeping all documents."""
    marked = mark_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    clean_col = make_unique_column_name(docs, "clean")
    cleaned = append_columns(
        marked, _remove_hits, f"{clean_col} string", {"hit_spans": F.col("hit_spans")}
    )
    return (
        cleaned.select("row.*", clean_col)
        .withColumn("text", F.when(F.col("text").isNotNull(), F.col(clean_col)))
        .drop(clean_col)
    )


class _Ngrams(NamedTuple):
    """Distinct n-grams of one length, with their word offsets in the benchmark and the items containing them."""

    hashes: HashSet
    starts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int) -> None:
        words = _normalised_words(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        hashes = words.hashes()
        n_words = np.diff(words.offsets)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.ngrams: dict[int, _Ngrams] = {}
        widths = np.minimum(n_words, window)
        for width in distinct(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            counts = n_words[item_indices] - width + 1
            starts = concat_ranges(words.offsets[item_indices], counts)
            keys = rolling_hashes(hashes, width)[starts]
            order = np.argsort(keys)
            keys, starts = keys[order], starts[order]
            is_new = run_starts(keys)
            for offset in range(width):
                is_new |= run_starts(self.codes[starts + offset])
            item_offsets = np.append(np.flatnonzero(is_new), len(keys))
            postings = np.repeat(item_indices, counts)[order].astype(np.int32)
            self.ngrams[width] = _Ngrams(
                HashSet(keys[is_new]), starts[is_new], item_offsets, postings
            )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return (document, start word, end word) for each verified match, and the distinct (document, item) pairs."""
        hashes = words.hashes()
        hits = [np.zeros((0, 3), np.int64)]
        matched_items = [np.zeros(0, np.int64)]
        for width, ngrams in self.ngrams.items():
            pos, ngram_idx = ngrams.hashes.find(rolling_hashes(hashes, width))
            doc_idx = np.searchsorted(words.offsets, pos, "right") - 1
            is_match = (pos + width <= words.offsets[doc_idx + 1]) & self._same(
                words, pos, ngrams.starts[ngram_idx], width
            )
            doc_idx, start, ngram_idx = (
                doc_idx[is_match],
                (pos - words.offsets[doc_idx])[is_match],
                ngram_idx[is_match],
            )
            hits.append(np.column_stack([doc_idx, start, start + width]))

            doc_idx, ngram_idx = np.divmod(
                distinct(doc_idx * len(ngrams.starts) + ngram_idx), len(ngrams.starts)
            )
            counts = ngrams.item_offsets[ngram_idx + 1] - ngrams.item_offsets[ngram_idx]
            items = ngrams.items[concat_ranges(ngrams.item_offsets[ngram_idx], counts)]
            matched_items.append(
                np.repeat(doc_idx, counts) * len(self.item_ids) + items
            )
        pairs = np.divmod(
            distinct(np.concatenate(matched_items)), max(len(self.item_ids), 1)
        )
        return np.concatenate(hits), np.column_stack(pairs)

    def _same(
        self, words: Words, starts: np.ndarray, item_starts: np.ndarray, width: int
    ) -> np.ndarray:
        word_mask = np.zeros(len(words.starts), bool)
        for offset in range(width):
            word_mask[starts + offset] = True
        codes = np.full(len(word_mask), -1)
        if len(starts):
            codes[word_mask] = pc.index_in(
                words.strings(np.flatnonzero(word_mask)), self.vocabulary
            ).fill_null(-1)
        return np.all(
            [
                codes[starts + offset] == self.codes[item_starts + offset]
                for offset in range(width)
            ],
            axis=0,
        )


def _normalised_words(column: pa.Array) -> Words:
    return Words.of(Texts.of(column).lower(), _SEPARATORS)


def _get_hit_spans(batch: pa.RecordBatch) -> list[list[Span]]:
    return [
        [(span["start"], span["end"]) for span in spans]
        for spans in batch["hit_spans"].to_pylist()
    ]


def _mark_hits(index: Broadcast, batch: pa.RecordBatch) -> tuple:
    words, spans, item_ids = (
        _normalised_words(batch["text"]),
        _get_hit_spans(batch),
        batch["item_ids"].to_pylist(),
    )
    hits, items = index.value.occurrences(words)
    for doc_idx, start, end in hits.tolist():
        spans[doc_idx].append((start, end))
    for doc_idx, item_idx in items.tolist():
        item_ids[doc_idx].append(index.value.item_ids[item_idx])
    spans = [merge_spans(doc_spans) for doc_spans in spans]
    n_hit = [sum(end - start for start, end in doc_spans) for doc_spans in spans]
    return (
        np.diff(words.offsets),
        n_hit,
        spans,
        [sorted(set(ids) - {None}) for ids in item_ids],
    )


def _remove_hits(batch: pa.RecordBatch) -> tuple:
    texts = Texts.of(batch["text"])
    return (
        remove_word_spans(texts, Words.of(texts, _SEPARATORS), _get_hit_spans(batch)),
    )
