"""The Spark plan that brings possible repeats together, for the word-level and the byte-level search.

1. Exact copies are set aside, so a text is searched once however often it occurs.
2. Texts are winnowed, and a count over the anchors alone finds those that occur more than once.
3. Only these anchors travel with their context, to a block where a ``Matcher`` compares them.
4. A crowded anchor is salted over several blocks. Each reports the windows that it could not
   settle alone, and a join on their 128-bit digests settles them across blocks.

No step lists pairs of documents, and no task holds more than a few blocks at a time. Several matchers
can search together and share the shuffles of the texts; a row's ``kind`` is the number of its matcher.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.arrays import (
    distinct,
    lookup,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from arrears.llm.batches import (
    Kernel,
    append_columns,
    arrow_schema,
    to_record_batch,
    group_starts,
    map_batches,
    materialize,
    text_slices,
    make_unique_column_name,
    whole_groups,
)
from arrears.llm.spans import SPANS_TYPE, Span, merge_spans
from arrears.llm.winnowing import winnow
from arrears.operators.joins import join_lookup

BLOCK_SIZE = 4096

_NULL_ID_SENTINEL = 2**63 - 1
_ROW_KEY = ["id", "checksum"]
_BLOCK_KEY = ["kind", "seed", "block"]
_ANCHOR_SCHEMA = "seed long, id long, checksum long, occurrences long"
_CONTEXT_SCHEMA = "seed long, n_blocks long, id long, checksum long, context binary, anchor long, starts array<long>"
_MATCH_SCHEMA = f"id long, checksum long, spans {SPANS_TYPE}, starts array<long>, open array<struct<shift: int, digest: binary>>"


class Symbols(NamedTuple):
    """Texts as symbols laid end to end, and a function that gives the bytes of a range of symbols."""

    codes: np.ndarray
    offsets: np.ndarray
    excerpt: Callable[[int, int], bytes]


@dataclass(frozen=True)
class Matcher(ABC):
    """How repeats of ``window`` symbols are recognised among contexts that share a seed of ``seed`` symbols."""

    window: int
    seed: int

    keeps_earliest: ClassVar[bool]

    def __post_init__(self) -> None:
        if not 0 < self.seed < self.window:
            raise ValueError(
                f"a seed must be shorter than the {self.window} symbols of a repeat, and not empty"
            )

    @property
    def reach(self) -> int:
        """How far a window can extend beyond either end of its seed."""
        return self.window - self.seed

    @abstractmethod
    def symbols(self, column: pa.Array) -> Symbols:
        """Split texts into symbols whose codes are the same in every batch."""

    @abstractmethod
    def exact_symbols(self, column: pa.Array) -> Symbols:
        """Split texts into symbols with small codes that are equal only for equal symbols."""

    @abstractmethod
    def match(
        self, contexts: np.ndarray, groups: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare contexts that are sorted by group and id, padded with 0 and aligned on column ``reach``.

        Returns two masks with one column per window start: the windows to remove, and those that
        stand for their content when other blocks of the same seed are consulted.
        """


def with_repeats_removed(
    docs: DataFrame,
    matchers: Sequence[Matcher],
    block_size: int,
    cut: Kernel,
    schema: str,
) -> DataFrame:
    """Append the columns that ``cut`` makes of each ``text`` and the ``spans`` of its repeats."""
    name = make_unique_column_name(docs, "repeats")
    repeats, (row_id, checksum) = F.col(name), _row_key()
    found = _find_repeated_spans(docs, matchers, block_size).select(
        F.struct("*").alias(name)
    )
    joined = docs.join(
        found, (row_id == repeats["id"]) & (checksum == repeats["checksum"]), "left"
    )
    return append_columns(joined, cut, schema, {"spans": repeats["spans"]}).drop(name)


def maximal_runs(
    spans: list[dict[str, int]] | None, length: int, window: int, kind: int = 0
) -> list[Span]:
    """One document's ``spans`` of one ``kind`` as ordered maximal runs within its ``length`` symbols."""
    if not spans or length < window:
        return []
    return merge_spans(
        (span["start"], min(span["end"], length))
        for span in spans
        if span["kind"] == kind
    )


def _row_key() -> tuple[Column, Column]:
    return F.coalesce(
        F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)
    ), F.xxhash64(F.col("text").cast("string"))


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(
        "kind", start.cast("long").alias("start"), end.cast("long").alias("end")
    ).alias("span")


def _get_matcher_setting(matchers: Sequence[Matcher], name: str) -> Column:
    return F.lit([getattr(matcher, name) for matcher in matchers])[F.col("kind")]


def _map_matchers(
    rows: DataFrame,
    matchers: Sequence[Matcher],
    kernel: Callable,
    schema: str,
    recut: Callable = text_slices,
) -> DataFrame:
    """What ``kernel`` makes of the rows with each matcher. A row that has a ``kind`` goes only to its own."""
    target = arrow_schema(f"kind long, {schema}")

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = []
        for kind, matcher in enumerate(matchers):
            own = (
                batch.filter(batch["kind"].to_numpy() == kind)
                if "kind" in batch.schema.names
                else batch
            )
            if len(own):
                columns = kernel(matcher, own)
                parts.append(
                    to_record_batch([np.full(len(columns[0]), kind), *columns], target)
                )
        return pa.concat_batches(parts).columns

    run.__name__ = kernel.__name__
    return map_batches(rows, run, f"kind long, {schema}", recut)


def _find_repeated_spans(
    docs: DataFrame, matchers: Sequence[Matcher], block_size: int
) -> DataFrame:
    row_id, checksum = _row_key()
    texts = docs.select(
        row_id.alias("id"), checksum.alias("checksum"), F.col("text").cast("string")
    )
    texts = texts.filter(
        F.octet_length("text") >= min(matcher.window for matcher in matchers)
    )
    is_later = F.col("id") > F.col("first_id")
    is_removed = is_later | ~_get_matcher_setting(matchers, "keeps_earliest")

    digests = materialize(
        texts.select(*_ROW_KEY, F.unhex(F.sha2("text", 256)).alias("digest")),
        "text-digests",
    )
    copies = materialize(
        _filter_duplicate_digests(digests).select(*_ROW_KEY, "first_id"), "copies"
    )
    originals = texts.join(copies.filter(is_later), _ROW_KEY, "left_anti")

    blocks = _build_candidate_contexts(originals, matchers, block_size).repartition(
        *_BLOCK_KEY
    )
    blocks = blocks.sortWithinPartitions(*_BLOCK_KEY, "id")
    findings = _map_matchers(
        blocks,
        matchers,
        _compare_blocks,
        _MATCH_SCHEMA,
        partial(whole_groups, keys=_BLOCK_KEY),
    )
    findings = materialize(findings, "repeats")

    across_blocks = _filter_duplicate_digests(
        findings.select(*_ROW_KEY, "kind", "starts", F.inline("open"))
    ).filter(is_removed)
    across_blocks = across_blocks.select(
        *_ROW_KEY, "kind", "shift", F.explode("starts").alias("start")
    )
    window_start = F.col("start") + F.col("shift")
    copies = copies.withColumn(
        "kind", F.explode(F.lit(list(range(len(matchers)))).cast("array<long>"))
    )
    return (
        findings.select(*_ROW_KEY, "kind", F.inline("spans"))
        .select(*_ROW_KEY, _make_span(F.col("start"), F.col("end")))
        .union(
            across_blocks.select(
                *_ROW_KEY,
                _make_span(
                    window_start,
                    window_start + _get_matcher_setting(matchers, "window"),
                ),
            )
        )
        .union(
            copies.filter(is_removed).select(
                *_ROW_KEY, _make_span(F.lit(0), F.lit(_NULL_ID_SENTINEL))
            )
        )
        .groupBy(*_ROW_KEY)
        .agg(F.collect_set("span").alias("spans"))
    )


def _filter_duplicate_digests(rows: DataFrame) -> DataFrame:
    """The rows whose ``digest`` occurs more than once, with ``first_id``, the smallest id that has it."""
    groups = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")
    )
    return join_lookup(rows, groups.filter(F.col("n") > 1).drop("n"), "digest", "inner")


def _build_candidate_contexts(
    texts: DataFrame, matchers: Sequence[Matcher], block_size: int
) -> DataFrame:
    """The context of every anchor that may be part of a repeat, with the block that it is compared in."""
    anchors = _map_matchers(texts, matchers, _list_anchors, _ANCHOR_SCHEMA)
    # Should seeds of two kinds have the same hash, that only sends a few more contexts to be compared.
    keeps_earliest = F.every(_get_matcher_setting(matchers, "keeps_earliest"))
    is_shared = F.when(keeps_earliest, F.min("id") < F.max("id")).otherwise(
        F.sum("occurrences") > 1
    )
    seeds = anchors.groupBy("seed").agg(
        is_shared.alias("shared"), F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    wanted = (
        join_lookup(anchors, seeds.filter("shared"), "seed", "inner")
        .groupBy(*_ROW_KEY)
        .agg(F.collect_set(F.struct("seed", "n_blocks")).alias("wanted"))
    )
    contexts = _map_matchers(
        texts.join(wanted, _ROW_KEY), matchers, _cut_contexts, _CONTEXT_SCHEMA
    )
    return contexts.withColumn(
        "block", F.pmod(F.xxhash64(*_ROW_KEY, F.col("starts")[0]), "n_blocks")
    )


def _list_anchors(matcher: Matcher, batch: pa.RecordBatch) -> tuple:
    symbols = matcher.symbols(batch["text"])
    anchors = winnow(symbols.codes, symbols.offsets, matcher.window, matcher.seed)
    identity = mix64(anchors.context_hash) ^ mix64(
        mix64(anchors.text) ^ anchors.seed_hash.view(np.uint64)
    )
    _, first, occurrences = np.unique(identity, return_index=True, return_counts=True)
    text = anchors.text[first]
    return (
        anchors.seed_hash[first],
        batch["id"].take(text),
        batch["checksum"].take(text),
        occurrences,
    )


def _cut_contexts(matcher: Matcher, batch: pa.RecordBatch) -> tuple:
    symbols = matcher.symbols(batch["text"])
    anchors = winnow(symbols.codes, symbols.offsets, matcher.window, matcher.seed)
    wanted = batch["wanted"].flatten()
    seeds, first = np.unique(wanted.field("seed").to_numpy(), return_index=True)
    seed_no = lookup(seeds, anchors.seed_hash)

    # A context that recurs in its document travels once, so a periodic text costs no more than its period.
    places = defaultdict(list)
    chosen = np.flatnonzero(seed_no >= 0)
    for anchor, text, start, end in zip(
        chosen, anchors.text[chosen], anchors.start[chosen], anchors.end[chosen]
    ):
        places[text, symbols.excerpt(start, end)].append(anchor)

    lead = np.array([found[0] for found in places.values()], np.int64)
    starts = anchors.start - symbols.offsets[anchors.text]
    return (
        anchors.seed_hash[lead],
        wanted.field("n_blocks").take(first[seed_no[lead]]),
        batch["id"].take(anchors.text[lead]),
        batch["checksum"].take(anchors.text[lead]),
        [context for _, context in places],
        anchors.position[lead] - anchors.start[lead],
        [starts[found] for found in places.values()],
    )


def _compare_blocks(matcher: Matcher, batch: pa.RecordBatch) -> tuple:
    symbols = matcher.exact_symbols(batch["context"])
    lengths = np.diff(symbols.offsets)
    indent = matcher.reach - batch["anchor"].to_numpy()
    contexts = np.zeros(
        (len(batch), matcher.reach + matcher.window), symbols.codes.dtype
    )
    contexts[
        offsets_to_parent_indices(symbols.offsets), concat_ranges(indent, lengths)
    ] = (symbols.codes + 1)
    removed, standing = matcher.match(
        contexts, np.cumsum(group_starts(batch, _BLOCK_KEY)), batch["id"].to_numpy()
    )
    standing &= batch["n_blocks"].to_numpy()[:, None] > 1

    # All windows of a context hold its seed, so those that are removed cover one stretch.
    has_span = removed.any(axis=1)
    first = removed.argmax(axis=1) - indent
    end = matcher.reach - removed[:, ::-1].argmax(axis=1) - indent + matcher.window
    if not matcher.keeps_earliest:
        recurs = batch["starts"].value_lengths().to_numpy() > 1
        has_span = has_span | recurs
        first = np.where(recurs, 0, first)
        end = np.where(recurs, lengths, end)

    rows = distinct(
        np.concatenate([np.flatnonzero(has_span), np.flatnonzero(standing.any(axis=1))])
    )
    spans, open_starts, open_windows = [], [], []
    for row, starts in zip(rows.tolist(), batch["starts"].take(rows).to_pylist()):
        low, high, origin = int(first[row]), int(end[row]), int(symbols.offsets[row])
        shifts = (np.flatnonzero(standing[row]) - indent[row]).tolist()
        windows = [
            symbols.excerpt(origin + shift, origin + shift + matcher.window)
            for shift in shifts
        ]
        spans.append(
            merge_spans((start + low, start + high) for start in starts)
            if has_span[row]
            else []
        )
        open_starts.append(starts if shifts else [])
        open_windows.append(
            [
                (shift, blake2b(text, digest_size=16).digest())
                for shift, text in zip(shifts, windows)
            ]
        )
    return (
        batch["id"].take(rows),
        batch["checksum"].take(rows),
        spans,
        open_starts,
        open_windows,
    )
