"""Tests for benchmark decontamination against the brute-force reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm import decontamination, queries
from arrears.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    sort_rows,
    random_text,
    read_sample_rows,
    values,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_records

# A synthetic benchmark with short, empty, duplicate and overlapping items.
BENCHMARK_ITEMS = [
    (10, random_text(1, 30)),
    (9, random_text(1, 13).upper()),
    (9, random_text(1, 13).upper()),
    (3, "One!"),
    (4, "ab, ab"),
    (5, " ... "),
    (6, None),
    (None, random_text(4, 20)),
    (7, "日本語"),
    (8, random_text(50, 40)),
]


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def get_contamination_results(rows):
    return values(rows, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 400])
def test_edge_cases_match_brute_force_with_and_without_sharding(
    spark, max_broadcast_bytes
):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    benchmark_df = with_conflicting_columns(make_benchmark(spark, BENCHMARK_ITEMS))
    result = collect_records(
        mark_contamination(
            docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
        )
    )
    assert get_contamination_results(result) == brute_force.contamination(
        make_edge_case_rows(), BENCHMARK_ITEMS
    )
    assert_conflicting_columns_preserved(result, replaced=["n_words"])


def test_drops_documents_at_five_percent_overlap_or_removes_spans(spark):
    item = random_text(1, 13)
    rows = [
        (1, f"{item}, {random_text(2, 247)}"),
        (2, f"{random_text(3, 248)} ({item})"),
        (3, random_text(1, 12)),
        (4, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    benchmark_df = make_benchmark(spark, [(1, item)])
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert values(collect_records(filtered_df), "doc_id", "text") == rows[1:]
    assert values(collect_records(cleaned_df), "doc_id", "text") == [
        (1, f", {random_text(2, 247)}"),
        (2, f"{random_text(3, 248)} ()"),
        *rows[2:],
    ]
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = random_text(1, 13).split()
    docs_df = make_documents(
        spark, [(1, " ".join(words[:6])), (2, " ".join(words[6:]))]
    ).coalesce(1)
    assert values(
        collect_records(
            mark_contamination(
                docs_df, make_benchmark(spark, [(1, random_text(1, 13))])
            )
        ),
        "n_hit",
    ) == [(0,), (0,)]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination.Words,
        "hashes",
        lambda words: np.zeros(len(words.starts), np.uint64),
    )
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": ["x", "y"], "text": ["a b c", "d e f"]}), 3
    )
    hits, matched_items = index.occurrences(
        decontamination._normalised_words(pa.array(["a b d e f", "c b a"]))
    )
    assert (hits.tolist(), matched_items.tolist()) == ([[0, 2, 5]], [[0, 1]])


def test_handles_empty_inputs(spark):
    assert (
        collect_records(
            mark_contamination(
                make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    result_df = mark_contamination(
        make_documents(spark, [(1, "two words")]), make_benchmark(spark, [])
    )
    assert get_contamination_results(collect_records(result_df)) == [
        (1, 2, 0, [], False)
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    reference = brute_force.contamination(
        read_sample_rows(data_dir),
        read_sample_rows(data_dir, "benchmark", ["item_id", "text"]),
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in reference
    ]
    assert (
        sort_rows(
            tuple(row.values())
            for row in collect_records(queries.benchmark_overlap(spark, data_dir))
        )
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)
