"""Pack document pieces into training sequences with little padding."""

from collections import Counter
from collections.abc import Mapping
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal, create_local_dataframe
from arrears.llm.batches import materialize
from arrears.llm.pack_plan import Pattern, plan_sequences
from arrears.llm.tokens import WINDOW, tokenize_into_pieces
from arrears.operators.running import BUCKET, with_running_totals

LENGTH_GRANULARITY = 4
MAX_PACKING_DEPTH = 3

_SLOT_SCHEMA = (
    "size long, first_rank long, n_pieces long, per_sequence long, first_sequence long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces and pack them, adding ``ids_crc32``, the checksum of each piece's token ids.

    The ``ids`` column, which ``assemble_sequences`` requires, is dropped unless ``keep_ids`` is set.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, window).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), window)


def pack_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    grain: int = LENGTH_GRANULARITY,
    max_depth: int = MAX_PACKING_DEPTH,
) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``start``, ``length``) of 1 to ``window`` tokens.

    Lengths are rounded up to multiples of ``grain``, which must divide ``window``. Only the length histogram is
    collected; ``pack_plan`` fits patterns of up to ``max_depth`` pieces to it. Each piece is then assigned to a
    sequence by its rank among pieces of the same size. Ranks are computed in buckets of about
    sqrt(total pieces) rows, which avoids skew by spreading a very common size across tasks.

    Sequence ids start at 0, and pieces are laid out contiguously from offset 0, longest first. Ties are broken by
    ``doc_id`` and ``start``, so the result is independent of partitioning. Duplicate rows count as separate pieces.
    """
    if window % grain:
        raise ValueError(f"a grain of {grain} does not divide the window of {window}")
    spark, piece = pieces.sparkSession, F.col("piece")
    sized_pieces = materialize(pieces, "pieces").select(
        F.struct("*").alias("piece"), F.ceil(F.col("length") / grain).alias("size")
    )

    histogram = np.zeros(window // grain + 1, np.int64)
    valid_size = F.when(F.col("size").between(1, window // grain), F.col("size"))
    for size, count in sized_pieces.groupBy(valid_size).count().collect():
        if size is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {window}")
        histogram[size] = count
    slots = create_local_dataframe(
        spark, _build_slots(plan_sequences(histogram, max_depth)), _SLOT_SCHEMA
    )

    piece_key = [piece["doc_id"], piece["start"], piece["length"]]
    n_buckets = typed_literal(
        (histogram // (isqrt(histogram.sum()) + 1) + 1).tolist(), "array<long>"
    )
    bucketed = sized_pieces.withColumn(
        BUCKET, F.pmod(F.xxhash64(*piece_key), n_buckets[F.col("size")])
    )
    ranked = with_running_totals(bucketed, {"rank": F.lit(1)}, piece_key, by=["size"])
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(slots), "size").filter(
        rank_in_slot.between(0, F.col("n_pieces") - 1)
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("per_sequence")
    )
    assigned = assigned.select("piece", sequence_id.alias("sequence_id"))

    window_spec = Window.partitionBy("sequence_id").orderBy(
        piece["length"].desc(), *piece_key
    )
    offset = (
        F.sum(piece["length"]).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        - piece["length"]
    )
    packed_piece = piece.withField("sequence_id", F.col("sequence_id")).withField(
        "offset", F.col("offset")
    )
    return (
        assigned.withColumn("offset", offset)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and ``ids``. The ``ids`` are
    right-padded with ``pad_id`` to ``window`` tokens, unless ``n_tokens`` is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.call_function(
        "rpad", ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _build_slots(plan: Mapping[Pattern, int]) -> list[dict[str, int]]:
    """Return the range of 1-based piece ranks assigned to each (pattern, size) pair in the plan."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, count in plan.items():
        for size, per_sequence in Counter(pattern).items():
            rank_range = {
                "size": size,
                "first_rank": assigned_counts[size] + 1,
                "n_pieces": per_sequence * count,
            }
            slots.append(
                {
                    **rank_range,
                    "per_sequence": per_sequence,
                    "first_sequence": first_sequence,
                }
            )
            assigned_counts[size] += per_sequence * count
        first_sequence += count
    return slots
