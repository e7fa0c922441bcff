"""Word shingling and exact prefix-filter blocking for set similarity joins.

Under any fixed ordering, two similar sets share several shingles in their prefixes (the extended prefix
filter of Wang, Li and Feng, 2012). The ordering used here puts common shingles last. The most frequent
shared shingles in each prefix can then be skipped, which leaves most documents with none.
Each remaining shingle assigns its document to a block keyed by the first document id seen with that shingle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.arrays import (
    HashSet,
    distinct,
    mix64,
    lengths_to_offsets,
    run_starts,
    rolling_hashes,
)
from arrears.llm.batches import (
    broadcast,
    stratified_limit,
    map_batches,
    materialize,
    text_slices,
)
from arrears.llm.text import Texts, Words
from arrears.operators.joins import join_lookup

MAX_COMMON_SHINGLES = 2**18

_COUNT_BATCH_BYTES = 2**23
_MIN_COMMON_COUNT = 3
_PROFILE_SCHEMA = (
    "id long, n_shingles long, digest binary, n_spare int, common_blocks array<long>"
)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` percent over sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle is hashed whole."""
        words = Words.of(Texts.of(column).lower())
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = mix64(rolling_hashes(hashes, self.words))
        return [
            (
                distinct(shingles[start : end - self.words + 1])
                if end - start >= self.words
                else mix64(rolling_hashes(hashes[start:end], max(end - start, 1)))
            )
            for start, end in zip(offsets, offsets[1:])
        ]

    def prefix(self, size: int) -> tuple[int, int]:
        """Return a set's prefix length and the number of shared prefix shingles that can safely be skipped."""
        extra_overlap = max(-(-size * self.percent // 100) - 1, 0)
        n_spare = -(-extra_overlap // 16)
        return size - extra_overlap + n_spare, n_spare


class _CommonShingles(NamedTuple):
    """Lookup table of common shingles with their frequency ranks (1-based, rarest first) and block ids."""

    hashes: HashSet
    places: np.ndarray
    blocks: np.ndarray


def assign_blocks(
    texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Profile (``id``, ``text``) rows and assign them to blocks so that every similar pair shares a block.

    Returns two DataFrames. The first has ``id``, ``n_shingles`` and ``first_id`` (the smallest id with the same
    shingle set) for each row. The second has ``block``, ``id`` and ``n_shingles`` for those first ids only.
    Rows with a null id or an empty set get a null ``first_id`` and no block.
    """
    texts_with_id = texts.filter(F.col("id").isNotNull())
    common = broadcast(
        texts.sparkSession, _find_common_shingles(texts_with_id, similarity)
    )
    profiles = materialize(
        map_batches(texts, partial(_profile_sets, similarity, common), _PROFILE_SCHEMA),
        "shingle-sets",
    )
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    first_ids = (
        profiles.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"))
    )
    profiles = join_lookup(profiles, first_ids, "digest").drop("digest")
    profiles = materialize(
        profiles.withColumn("first_id", F.when(is_matchable, F.col("first_id"))),
        "shingle-sets",
    )

    # This window has no hot keys: common shingles already have a block and are excluded from the postings.
    postings = map_batches(
        texts_with_id,
        partial(_emit_prefix_postings, similarity, common),
        "shingle long, id long",
    )
    shingle_window = Window.partitionBy("shingle")
    rare_blocks = (
        postings.withColumns(
            {
                "n": F.count("*").over(shingle_window),
                "block": F.min("id").over(shingle_window),
            }
        )
        .filter(F.col("n") > 1)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set(F.struct("n", "shingle", "block")))[
                "block"
            ].alias("rare_blocks")
        )
    )
    blocks = F.concat(
        F.coalesce("rare_blocks", F.array().cast("array<long>")), "common_blocks"
    )
    required_blocks = F.array_distinct(
        F.slice(blocks, 1, F.greatest(F.size(blocks) - F.col("n_spare"), F.lit(0)))
    )
    members = profiles.filter(F.col("id") == F.col("first_id")).join(
        rare_blocks, "id", "left"
    )
    members = members.select(
        F.explode(required_blocks).alias("block"), "id", "n_shingles"
    )
    return profiles.select("id", "n_shingles", "first_id"), materialize(
        members, "shingle-blocks"
    )


def _find_common_shingles(texts: DataFrame, similarity: Similarity) -> _CommonShingles:
    """Find the top ``MAX_COMMON_SHINGLES`` shingles by within-batch repeats. The choice affects performance only."""
    batch_counts = map_batches(
        texts,
        partial(_count_shingles, similarity),
        "shingle long, n long, id long",
        _rebatch_for_counting,
    )
    totals = batch_counts.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("id").alias("block")
    )
    top = stratified_limit(
        totals, "shingle", [F.desc("n"), "shingle"], MAX_COMMON_SHINGLES
    ).toArrow()
    top = top.sort_by([("n", "descending"), ("shingle", "ascending")])
    hashes = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return _CommonShingles(
        HashSet(hashes[order]), len(order) - order, top["block"].to_numpy()[::-1].copy()
    )


def _rebatch_for_counting(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return text_slices(batches, _COUNT_BATCH_BYTES)


def _count_shingles(similarity: Similarity, batch: pa.RecordBatch) -> tuple:
    sets = [
        shingles
        for sub_batch in text_slices([batch])
        for shingles in similarity.sets(sub_batch["text"])
    ]
    shingles, ends = np.concatenate(sets), np.cumsum(
        [len(shingles) for shingles in sets]
    )
    sorted_shingles = np.sort(shingles)
    lag = _MIN_COMMON_COUNT - 1
    common = HashSet(
        distinct(sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]])
    )
    positions, common_idx = common.find(shingles)
    ids = batch["id"].to_numpy()[np.searchsorted(ends, positions, "right")]
    order = np.lexsort([ids, common_idx])
    return (
        common.hashes.view(np.int64),
        np.bincount(common_idx),
        ids[order][run_starts(common_idx[order])],
    )


def _iter_prefixes(
    similarity: Similarity, common: _CommonShingles, column: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each text's shingle set, its rare prefix shingles, and the ranks of its common prefix shingles."""
    sets = similarity.sets(column)
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    ranks = np.zeros(offsets[-1], np.int64)
    positions, common_idx = common.hashes.find(np.concatenate(sets))
    ranks[positions] = common.places[common_idx]
    for shingles, doc_ranks in zip(sets, np.split(ranks, offsets[1:-1])):
        length, _ = similarity.prefix(len(shingles))
        rare = shingles[doc_ranks == 0][:length]
        yield shingles, rare, (
            np.sort(doc_ranks)[len(rare) : length]
            if len(rare) < length
            else doc_ranks[:0]
        )


def _profile_sets(
    similarity: Similarity, common: Broadcast, batch: pa.RecordBatch
) -> tuple:
    sets, _, ranks = zip(*_iter_prefixes(similarity, common.value, batch["text"]))
    return (
        batch["id"],
        [len(shingles) for shingles in sets],
        [blake2b(shingles.tobytes(), digest_size=16).digest() for shingles in sets],
        [similarity.prefix(len(shingles))[1] for shingles in sets],
        [common.value.blocks[doc_ranks - 1] for doc_ranks in ranks],
    )


def _emit_prefix_postings(
    similarity: Similarity, common: Broadcast, batch: pa.RecordBatch
) -> tuple:
    prefixes = [
        rare for _, rare, _ in _iter_prefixes(similarity, common.value, batch["text"])
    ]
    return np.concatenate(prefixes).view(np.int64), np.repeat(
        batch["id"].to_numpy(), [len(rare) for rare in prefixes]
    )
