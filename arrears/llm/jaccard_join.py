"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
single shingle. Rows with no words, null text or a null id never match.
Rows that share an id are treated as one document with the combined matches of all its texts.

Documents with identical shingle sets are deduplicated to the first one. These representatives are assigned
to blocks (see ``shingles``), large blocks are salted into tiles of bounded size, and a dual-tree traversal
of each tile's signature tree finds and verifies the matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.batches import (
    group_starts,
    map_batches,
    materialize,
    text_slices,
    make_unique_column_name,
    whole_groups,
)
from arrears.llm.components import connected_components
from arrears.llm.shingles import Similarity, assign_blocks
from arrears.llm.signature_tree import SignatureTree
from arrears.operators.joins import join_lookup

TILE_SHINGLES = 2**18

_LEFT, _RIGHT, _BOTH = 1, 2, 3
_ROW_WEIGHT = 32
_TILE_KEY = ["block", "left_part", "right_part"]
_EDGE_SCHEMA = "id long, other_id long"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each input row.

    Pairs already known to be connected are skipped, so the cost of a large near-duplicate cluster is roughly
    linear in its size. Each part of a salted block is first joined with itself and a sample of the previous
    part. Only members outside the block's largest component are then compared with the other parts.
    """
    profiles, members, texts = _generate_candidates(docs, similarity, tile_shingles)
    find_edges = partial(
        _map_tiles,
        texts,
        kernel=partial(_connect_tiles, similarity),
        schema=_EDGE_SCHEMA,
    )

    duplicates = profiles.filter(F.col("first_id") < F.col("id")).select(
        "id", F.col("first_id").alias("other_id")
    )
    edges = connected_components(
        materialize(
            find_edges(_build_diagonal_tiles(members)).union(duplicates).distinct(),
            "links",
        )
    )
    salted = members.filter(F.col("n_parts") > 1)
    if not salted.isEmpty():
        tiles = materialize(
            _build_residual_tiles(salted, edges, tile_shingles), "tiles"
        )
        if not tiles.isEmpty():
            edges = connected_components(
                materialize(find_edges(tiles).union(edges).distinct(), "links")
            )
    return profiles.join(edges, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("other_id", "id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    Each set is represented by its first document. The first DataFrame has ``doc_id``, a smaller ``other_id``
    and their ``jaccard`` similarity. The second maps every row's ``doc_id`` to its ``representative_id``.
    """
    profiles, members, texts = _generate_candidates(docs, similarity, tile_shingles)
    part = F.col("part")
    other_part = F.col("other_part")
    tiles = members.withColumn("other_part", F.explode(_index_range("n_parts")))
    side = (
        F.when(part < other_part, _LEFT)
        .when(part > other_part, _RIGHT)
        .otherwise(_BOTH)
    )
    tiles = _assign_tiles(
        tiles,
        F.least(part, other_part),
        F.greatest(part, other_part),
        side,
        F.col("id"),
    )
    pairs = _map_tiles(
        texts,
        tiles,
        partial(_join_tiles, similarity),
        f"{_EDGE_SCHEMA}, jaccard double",
    )
    return (
        pairs.groupBy(F.col("id").alias("doc_id"), "other_id").agg(
            F.max("jaccard").alias("jaccard")
        ),
        profiles.select(
            F.col("id").alias("doc_id"),
            F.coalesce("first_id", "id").alias("representative_id"),
        ),
    )


def count_links(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Count the matches (``n_links``) of each distinct non-null ``doc_id`` in the output of ``find_similar_pairs``.

    A document matches every other document with the same or a similar shingle set. Counts come from group
    sizes, without expanding groups into pairs. An id with several texts gets the sum of their counts.
    """
    members = membership.dropna().distinct()
    sizes = members.groupBy(F.col("representative_id").alias("other_id")).count()
    symmetric_pairs = pairs.select("doc_id", "other_id").union(
        pairs.select("other_id", "doc_id")
    )
    linked = join_lookup(symmetric_pairs, sizes, "other_id").select(
        F.col("doc_id").alias("representative_id"), "count"
    )
    link_counts = linked.union(sizes.select("other_id", F.col("count") - 1))
    set_totals = link_counts.groupBy("representative_id").agg(
        F.sum("count").alias("count")
    )
    return (
        join_lookup(members, set_totals, "representative_id")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("n_links"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster and deduplicate repeated rows, preserving all columns."""
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = (
        clusters.filter(F.col("component_id") < F.col("doc_id"))
        .select("doc_id")
        .hint("merge")
    )
    hash_col = make_unique_column_name(docs, "checksum")
    retained = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return (
        retained.withColumn(hash_col, F.xxhash64("text"))
        .dropDuplicates(["doc_id", hash_col])
        .drop(hash_col)
    )


def _generate_candidates(
    docs: DataFrame, similarity: Similarity, tile_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all row profiles, the block members and their texts, materialized to avoid rescanning the corpus."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    profiles, members = assign_blocks(texts, similarity)
    members = _split_blocks(members, tile_shingles)
    return (
        profiles,
        members,
        materialize(texts.join(members.hint("merge"), "id", "left_semi"), "candidates"),
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _part_count(tile_shingles: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("n_shingles") + _ROW_WEIGHT) / tile_shingles), F.count("*")
    )


def _split_blocks(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Drop singleton blocks and salt the rest, hashing each member to one ``part`` of its block's ``n_parts``."""
    blocks = members.groupBy("block").agg(
        _part_count(tile_shingles).alias("n_parts"), F.count("*").alias("n")
    )
    members = join_lookup(
        members, blocks.filter(F.col("n") > 1).drop("n"), "block", "inner"
    )
    return materialize(
        members.withColumn("part", F.pmod(F.xxhash64("id"), "n_parts")), "block-parts"
    )


def _assign_tiles(
    members: DataFrame, left: Column, right: Column, side: Column, component_id: Column
) -> DataFrame:
    tile_cols = {
        "left_part": left,
        "right_part": right,
        "side": side,
        "class": component_id,
    }
    return members.select(
        "block", "id", *[column.alias(name) for name, column in tile_cols.items()]
    )


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per part, replicating about 1 in 16 members to the next part to connect the parts."""
    is_replicated = (F.col("n_parts") > 1) & (
        F.pmod(F.xxhash64("block", "id"), F.lit(16)) == 0
    )
    parts = F.when(
        is_replicated, F.array("part", (F.col("part") + 1) % F.col("n_parts"))
    ).otherwise(F.array("part"))
    members = members.withColumn("part", F.explode(parts))
    return _assign_tiles(
        members, F.col("part"), F.col("part"), F.lit(_BOTH), F.col("id")
    )


def _build_residual_tiles(
    members: DataFrame, edges: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that compare members outside their block's largest component with every part of the block."""
    members = members.join(edges, "id", "left").withColumn(
        "class", F.coalesce("other_id", "id")
    )
    members = materialize(members, "block-classes")
    largest = members.groupBy("block", "class").count().groupBy("block")
    largest = largest.agg(F.max(F.struct("count", "class"))["class"].alias("largest"))
    residual_members = join_lookup(members, largest, "block").filter(
        F.col("class") != F.col("largest")
    )
    counts = residual_members.groupBy("block").agg(
        _part_count(tile_shingles).alias("n_left_parts")
    )

    left = join_lookup(residual_members, counts, "block").withColumn(
        "other", F.explode(_index_range("n_parts"))
    )
    right = join_lookup(members, counts, "block", "inner").withColumn(
        "other", F.explode(_index_range("n_left_parts"))
    )
    left = _assign_tiles(
        left,
        F.pmod(F.xxhash64("id"), "n_left_parts"),
        F.col("other"),
        F.lit(_LEFT),
        F.col("class"),
    )
    return left.union(
        _assign_tiles(
            right, F.col("other"), F.col("part"), F.lit(_RIGHT), F.col("class")
        )
    )


def _map_tiles(
    texts: DataFrame, tiles: DataFrame, kernel: partial, schema: str
) -> DataFrame:
    """Run ``kernel`` on the texts of complete tiles. ``tiles`` grows with the corpus, so it is never broadcast."""
    tile_texts = (
        tiles.hint("merge")
        .join(texts, "id")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "id")
    )
    return map_batches(tile_texts, kernel, schema, _rebatch_by_tile)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return whole_groups(text_slices(batches), _TILE_KEY)


def _build_signature_trees(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, SignatureTree]]:
    """Yield the row indices and signature tree of each tile in a batch."""
    shingle_sets = [
        shingles
        for chunk in text_slices([batch])
        for shingles in similarity.sets(chunk["text"])
    ]
    has_shingles = np.array([len(shingles) > 0 for shingles in shingle_sets])
    sides = batch["side"].to_numpy()
    for rows in np.split(
        np.arange(len(batch)), np.flatnonzero(group_starts(batch, _TILE_KEY))[1:]
    ):
        rows = rows[has_shingles[rows]]
        if len(rows) > 1:
            yield rows, SignatureTree(
                [shingle_sets[row] for row in rows], similarity.percent, sides[rows]
            )


def _connect_tiles(similarity: Similarity, batch: pa.RecordBatch) -> tuple:
    """Return edges from each component to the smallest component id reachable within its tile."""
    old_ids = batch["class"].to_numpy()
    new_ids = old_ids.copy()
    for rows, tree in _build_signature_trees(similarity, batch):
        component_ids = old_ids[rows]
        for link in tree.links(component_ids):
            smaller, larger = sorted(
                [component_ids[link.one], component_ids[link.other]]
            )
            component_ids[component_ids == larger] = smaller
        new_ids[rows] = component_ids
    return old_ids[new_ids < old_ids], new_ids[new_ids < old_ids]


def _join_tiles(similarity: Similarity, batch: pa.RecordBatch) -> tuple:
    ids = batch["id"].to_numpy()
    larger_ids = []
    smaller_ids = []
    jaccard = []
    for rows, tree in _build_signature_trees(similarity, batch):
        for link in tree.links():
            doc_id = ids[rows[link.one]]
            other_id = ids[rows[link.other]]
            if doc_id != other_id:
                larger_ids.append(max(doc_id, other_id))
                smaller_ids.append(min(doc_id, other_id))
                jaccard.append(link.n_common / link.n_union)
    return larger_ids, smaller_ids, jaccard
