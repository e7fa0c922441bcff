"""Tests for tokenization and sequence packing, using exact round trips and the solver's optimality conditions."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrears.llm import queries
from arrears.llm.pack_plan import (
    enumerate_packing_patterns,
    plan_sequences,
    solve_repeats,
)
from arrears.llm.packing import assemble_sequences, pack_documents, pack_pieces
from arrears.llm.tokens import DEFAULT_VOCABULARY, _Encoder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    sort_rows,
    read_sample_rows,
    values,
    with_conflicting_columns,
)
from tests.support import collect_records

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


def read_tokenizer_file(filename=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def expected_pieces(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
        pieces += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks
        ]
    return sort_rows(pieces)


def sequence_lengths(pieces, max_length=2048):
    """Return each sequence's token count, asserting contiguous sequence ids and piece offsets and no overflow."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    encoder = _Encoder(read_tokenizer_file(name))
    fragments = [
        *"  \n\t\r'.,!$aZ7é日😀\0\x1c\x85\xa0 　—",
        "the",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(1000)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packing_patterns_fill_window_exactly():
    patterns = enumerate_packing_patterns(np.array([1, 2, 3, 5, 6]), 6, 3).tolist()
    assert sorted(patterns) == [[2, 2, 2], [3, 2, 1], [3, 3, 0], [5, 1, 0], [6, 0, 0]]


@pytest.mark.parametrize("seed", range(6))
def test_solution_is_optimal_and_plan_uses_each_piece_once(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0, rng.integers(1, 10 ** (1 + 2 * seed), 40) * (rng.random(40) < 0.7)
    )
    patterns = enumerate_packing_patterns(np.flatnonzero(histogram), 40, 3)
    packing_matrix = np.array([np.bincount(row, minlength=41)[1:] for row in patterns])
    repeats = solve_repeats(patterns, histogram)
    gradient = (
        packing_matrix @ (histogram[1:] - repeats @ packing_matrix) / histogram.max()
    )
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-7
        and np.abs(gradient[repeats > 0]).max() < 1e-7
    )

    packed_counts = Counter()
    for pattern, count in plan_sequences(histogram, 3).items():
        assert sum(pattern) <= 40
        for length in pattern:
            packed_counts[length] += count
    assert [packed_counts[length] for length in range(41)] == histogram.tolist()


def test_solver_finds_perfect_packing_that_best_fit_misses():
    assert plan_sequences(np.array([0, 0, 0, 200, 100, 0, 0, 0, 0, 0, 0]), 3) == {
        (4, 3, 3): 100
    }


def test_edge_cases_round_trip_through_packed_sequences(spark):
    packed_df = pack_documents(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())),
        keep_ids=True,
    )
    pieces = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, pad_id=7))
    }
    assert values(pieces, *PIECE_COLUMNS) == expected_pieces(make_edge_case_rows())
    assert sorted(sequence_lengths(pieces)) == sorted(
        row["n_tokens"] for row in sequences.values()
    )
    for piece in pieces:
        assert sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
    for row in sequences.values():
        padding = (
            [] if row["n_tokens"].bit_count() == 1 else [7] * (2048 - row["n_tokens"])
        )
        assert np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist() == padding


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = F.when(F.col("id") % 2 == 0, 20).otherwise(F.col("id") % 63 + 1)
    pieces_df = with_conflicting_columns(
        spark.range(3000)
        .select("id", F.lit(0), length)
        .toDF("doc_id", "start", "length")
    )
    single_partition, multi_partition = (
        collect_records(pack_pieces(pieces_df.repartition(n), window=64, grain=1))
        for n in (1, 7)
    )
    assert values(single_partition, "doc_id", "sequence_id", "offset") == values(
        multi_partition, "doc_id", "sequence_id", "offset"
    )
    assert np.mean(sequence_lengths(single_partition, 64)) > 0.95 * 64
    assert_conflicting_columns_preserved(single_partition, replaced=["offset"])


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert collect_records(pack_documents(make_documents(spark, []))) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 2049), (2, 0, None)], "doc_id long, start long, length long"
            )
        )


def test_job_packs_sample_data_with_under_one_percent_padding(spark, data_dir):
    pieces = collect_records(queries.packed_pieces(spark, data_dir))
    assert values(pieces, *PIECE_COLUMNS) == expected_pieces(read_sample_rows(data_dir))
    assert np.mean(sequence_lengths(pieces)) > 0.99 * 2048
