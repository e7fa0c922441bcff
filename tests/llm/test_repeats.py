"""Tests for word-level and byte-level substring deduplication against the brute-force reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from arrears.llm import queries
from arrears.llm.substring_dedup import remove_repeated_passages
from arrears.llm.suffix_dedup import remove_repeated_bytes
from arrears.llm.suffix_sort import sort_suffixes
from arrears.llm.winnowing import winnow
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    random_text,
    read_sample_rows,
    values,
    with_conflicting_columns,
)
from tests.support import collect_records


def passage_results(rows):
    rows_with_words = [
        row | {"kept_words": brute_force.words(row["kept_text"])} for row in rows
    ]
    return values(rows_with_words, "doc_id", "n_words", "n_removed", "kept_words")


def byte_results(rows):
    rows_with_counts = [row | {"n_spans": len(row["removed_spans"])} for row in rows]
    return values(
        rows_with_counts, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    )


def make_overlapping_repeat_rows(seed):
    """Generate texts from a three-word vocabulary to produce overlapping repeats of varying lengths."""
    rng = random.Random(seed)
    return [
        (rng.randrange(150), " ".join(rng.choices("aaabbc", k=rng.randrange(70))))
        for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("min_words", "seed_words", "block_size"),
    [(8, 3, 4096), (8, 1, 5), (12, 11, 2), (10, 4, 40)],
)
def test_passage_dedup_matches_brute_force_across_block_sizes(
    spark, min_words, seed_words, block_size
):
    rows = make_overlapping_repeat_rows(seed_words)
    result = collect_records(
        remove_repeated_passages(
            make_documents(spark, rows), min_words, seed_words, block_size
        )
    )
    assert passage_results(result) == brute_force.repeated_passages(rows, min_words)
    assert (
        0
        < sum(row["n_removed"] for row in result)
        < sum(row["n_words"] for row in result)
    )


@pytest.mark.parametrize(("min_bytes", "block_size"), [(20, 4096), (21, 3), (26, 30)])
def test_byte_dedup_matches_brute_force_across_block_sizes(
    spark, min_bytes, block_size
):
    rows = make_overlapping_repeat_rows(min_bytes)
    result = collect_records(
        remove_repeated_bytes(
            make_documents(spark, rows), min_bytes, block_size=block_size
        )
    )
    assert byte_results(result) == brute_force.repeated_bytes(rows, min_bytes)
    assert (
        0
        < sum(row["n_removed"] for row in result)
        < sum(row["n_bytes"] for row in result)
    )


def test_dedup_is_exact_for_frequent_passages_and_duplicate_groups(spark):
    base_text = random_text(1, 300)
    passage = random_text(2, 90)
    rows = [(3 * n, base_text) for n in range(60)] + [
        (3 * n + 1, replace_random_words(base_text, n, 3)) for n in range(60)
    ]
    rows += [
        (3 * n + 2, f"{random_text(10 + n, 30)} {passage} {random_text(100 + n, 30)}")
        for n in range(60)
    ]
    docs_df = make_documents(spark, rows)
    assert passage_results(
        collect_records(remove_repeated_passages(docs_df, block_size=8))
    ) == brute_force.repeated_passages(rows)
    assert byte_results(
        collect_records(remove_repeated_bytes(docs_df, block_size=8))
    ) == brute_force.repeated_bytes(rows)


def test_removes_repeats_of_at_least_fifty_words_and_keeps_first_occurrence(spark):
    shared_words = random_text(1, 50).split()
    rows = [
        (1, " ".join(shared_words)),
        (2, f"before\n{'  '.join(shared_words)}\nafter"),
        (3, " ".join([*shared_words[:49], "end"])),
    ]
    result = values(
        collect_records(remove_repeated_passages(make_documents(spark, rows))),
        "doc_id",
        "removed_spans",
        "kept_text",
    )
    assert result == [
        (1, [], rows[0][1]),
        (2, [{"start": 1, "end": 51}], "before\n\nafter"),
        (3, [], rows[2][1]),
    ]


def test_whole_characters_extends_removed_spans_to_utf8_boundaries(spark):
    shared_text = random_text(1, 100)
    docs_df = make_documents(
        spark, [(1, f"a{shared_text}é1"), (2, f"b{shared_text}è2")]
    )
    assert values(collect_records(remove_repeated_bytes(docs_df)), "kept_bytes") == [
        (b"a\xa91",),
        (b"b\xa82",),
    ]
    assert values(
        collect_records(remove_repeated_bytes(docs_df, whole_characters=True)),
        "kept_bytes",
    ) == [(b"a1",), (b"b2",)]


def test_edge_cases_match_brute_force(spark):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    passage_rows = collect_records(remove_repeated_passages(docs_df))
    byte_rows = collect_records(remove_repeated_bytes(docs_df))
    assert passage_results(passage_rows) == brute_force.repeated_passages(
        make_edge_case_rows()
    )
    assert byte_results(byte_rows) == brute_force.repeated_bytes(make_edge_case_rows())
    assert_conflicting_columns_preserved(passage_rows, replaced=["n_words"])
    assert_conflicting_columns_preserved(byte_rows)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert collect_records(remove(make_documents(spark, []))) == []


def test_jobs_match_brute_force_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir)
    passage_rows = sort_rows(
        tuple(row.values())
        for row in collect_records(queries.repeated_passages(spark, data_dir))
    )
    expected = brute_force.repeated_passages(rows)
    assert passage_rows == [
        (*counts, sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in expected
    ]
    byte_rows = sort_rows(
        tuple(row.values())
        for row in collect_records(queries.repeated_bytes(spark, data_dir))
    )
    assert byte_rows == [
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in brute_force.repeated_bytes(rows)
    ]


@pytest.mark.parametrize("base", [1_000_000_007, 1])
def test_suffix_sort_handles_anagram_hash_collisions_from_initial_base(base):
    rng = np.random.default_rng(0)
    suffixes = rng.integers(1, 3, (500, 12))
    buckets = np.sort(rng.geometric(0.3, 500))
    order, lcp_lengths = sort_suffixes(suffixes, buckets, base)
    assert order.tolist() == sorted(
        range(500), key=lambda row: (buckets[row], suffixes[row].tolist())
    )
    for prev_row, row, lcp in zip(order, order[1:], lcp_lengths[1:]):
        expected_lcp = np.cumprod(suffixes[prev_row] == suffixes[row]).sum()
        assert lcp == (expected_lcp if buckets[prev_row] == buckets[row] else -1)


def test_each_window_has_one_anchor_and_equal_windows_share_its_offset():
    symbols = np.random.default_rng(0).integers(0, 2, 80_000)
    offsets = np.array([0, 0, 5, 14, 32_770, 80_000])
    anchors = winnow(symbols, offsets, 9, 4)
    anchor_offsets = {}
    starts = []
    for position, start, end in zip(anchors.position, anchors.start, anchors.end):
        for window_start in range(start, end - 8):
            starts.append(window_start)
            assert (
                anchor_offsets.setdefault(
                    symbols[window_start : window_start + 9].tobytes(),
                    position - window_start,
                )
                == position - window_start
            )
    assert starts == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - 8)
    ]


@pytest.mark.parametrize("block_size", [4096, 3])
def test_combined_dedup_removes_union_of_byte_and_word_spans(spark, block_size):
    texts = [text for _, text in make_overlapping_repeat_rows(5)] + [
        "p q r s t u v w x y"
    ] * 2
    substring_counts = Counter(
        substring
        for text in texts
        for substring in brute_force.sliding_windows(text, 24)
    )
    seen_passages = set()
    expected = {}
    for doc_id, text in enumerate(texts):
        passages = brute_force.sliding_windows(words := brute_force.words(text), 10)
        word_mask = brute_force.coverage_mask(
            len(words),
            [n for n, passage in enumerate(passages) if passage in seen_passages],
            10,
        )
        # Each word is one letter long. A space is removed only if both adjacent words are removed.
        passage_char_mask = [
            word_mask[n // 2] and word_mask[(n + 1) // 2] for n in range(len(text))
        ]
        starts = [
            n
            for n, substring in enumerate(brute_force.sliding_windows(text, 24))
            if substring_counts[substring] > 1
        ]
        flagged_chars = zip(
            text,
            passage_char_mask,
            brute_force.coverage_mask(len(text), starts, 24),
            strict=True,
        )
        expected[doc_id] = "".join(
            char for char, *removal_flags in flagged_chars if not any(removal_flags)
        ).encode()
        seen_passages.update(passages)
    deduplicated_df = remove_repeated_bytes(
        make_documents(spark, list(enumerate(texts))),
        24,
        block_size=block_size,
        min_words=10,
    )
    assert {
        row["doc_id"]: row["kept_bytes"] for row in collect_records(deduplicated_df)
    } == expected
