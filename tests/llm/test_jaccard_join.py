"""Tests for the Jaccard join, signature trees and connected components against the brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from arrears.llm import queries
from arrears.llm.components import connected_components
from arrears.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    find_similar_pairs,
    cluster_near_duplicates,
)
from arrears.llm.shingles import Similarity, assign_blocks
from arrears.llm.signature_tree import SignatureTree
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


def collect_clusters(df):
    return values(collect_records(df), "doc_id", "n_shingles", "component_id")


def make_borderline_rows():
    """Build groups of texts with similarities above and below the threshold, some sharing a boilerplate prefix."""
    rng, texts = random.Random(5), []
    for group, length in enumerate([6, 13, 25, 60, 100, 100, 250]):
        base_text = (
            f"{random_text(99, 12 * (group % 2))} {random_text(group, length)}".strip()
        )
        texts += [
            replace_random_words(
                base_text, rng.randrange(10**6), rng.randrange(2 + length // 40)
            )
            for _ in range(25)
        ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(5, 80, 2**18), (5, 80, 500), (2, 93, 300)]
)
def test_clusters_match_brute_force_across_tile_sizes(
    spark, width, percent, tile_shingles
):
    rows = make_borderline_rows()
    clusters_df = cluster_near_duplicates(
        make_documents(spark, rows), Similarity(width, percent), tile_shingles
    )
    assert collect_clusters(clusters_df) == brute_force.similarity_clusters(
        rows, width, percent
    )


def test_finds_all_similar_pairs_between_representatives(spark):
    rows = make_borderline_rows()
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, rows), tile_shingles=800
    )
    representative_ids = {
        brute_force.shingles(text): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    expected_pairs = brute_force.links(
        [row for row in rows if row[0] in representative_ids.values()]
    )
    assert values(
        collect_records(pairs_df), "doc_id", "other_id", "jaccard"
    ) == sort_rows((*ids, jaccard) for ids, jaccard in expected_pairs.items())
    expected_membership = sort_rows(
        (doc_id, representative_ids[brute_force.shingles(text)])
        for doc_id, text in rows
    )
    assert (
        values(collect_records(membership_df), "doc_id", "representative_id")
        == expected_membership
    )
    degrees = Counter(doc_id for link in brute_force.links(rows) for doc_id in link)
    assert dict(count_links(pairs_df, membership_df).collect()) == {
        doc_id: degrees[doc_id] for doc_id, _ in rows
    }


def test_count_links_deduplicates_rows_and_ignores_null_ids(spark):
    members = [(1, 1), (1, 1), (2, 1), (3, 3), (4, 4), (None, None)]
    membership_df = spark.createDataFrame(
        members, "doc_id long, representative_id long"
    )
    pairs_df = spark.createDataFrame([(3, 1)], "doc_id long, other_id long")
    assert sorted(count_links(pairs_df, membership_df).collect()) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 0),
    ]
    assert count_links(pairs_df.limit(0), membership_df.limit(0)).isEmpty()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = random_text(1, 30).split()
    rows = [
        (doc_id, " ".join(words[: n_shingles + 4]))
        for doc_id, n_shingles in [(4, 25), (3, 20), (2, 16), (1, 12)]
    ]
    assert collect_clusters(cluster_near_duplicates(make_documents(spark, rows))) == [
        (1, 12, 1),
        (2, 16, 2),
        (3, 20, 2),
        (4, 25, 2),
    ]


def test_shared_boilerplate_creates_no_candidate_blocks(spark):
    docs_df = make_documents(
        spark,
        [(n, f"{random_text(0, 20)}\n{random_text(n + 1, 30)}") for n in range(300)],
    )
    _, members_df = assign_blocks(
        docs_df.withColumnRenamed("doc_id", "id"), Similarity()
    )
    assert members_df.count() == 0


def test_edge_cases_match_brute_force(spark):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    expected = brute_force.similarity_clusters(make_edge_case_rows())
    assert collect_clusters(cluster_near_duplicates(docs_df)) == expected
    deduplicated = collect_records(drop_near_duplicates(docs_df))
    component_ids = {component_id for _, _, component_id in expected}
    assert values(deduplicated, "doc_id", "text") == sort_rows(
        {row for row in make_edge_case_rows() if row[0] in component_ids}
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert collect_records(cluster_near_duplicates(make_documents(spark, []))) == []


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force.similarity_clusters(read_sample_rows(data_dir))
    assert collect_clusters(queries.near_duplicate_classes(spark, data_dir)) == expected


@pytest.mark.parametrize("n_tokens", [12, 3000])
def test_signature_tree_finds_all_cross_side_pairs_even_with_folded_bitmaps(n_tokens):
    rng = np.random.default_rng(n_tokens)
    bases = [rng.integers(0, n_tokens, rng.integers(2, 14)) for _ in range(100)]
    token_sets = [
        np.unique(np.append(base[rng.integers(2) :], rng.integers(0, n_tokens, 1)))
        for base in bases * 3
    ]
    sides = rng.integers(1, 4, len(token_sets))
    expected = [
        (left, right)
        for left, right in combinations(range(len(token_sets)), 2)
        if sides[left] | sides[right] == 3
        and 100 * len({*token_sets[left]} & {*token_sets[right]})
        >= 70 * len({*token_sets[left], *token_sets[right]})
    ]
    assert expected
    assert (
        sorted(
            tuple(sorted(link[:2]))
            for link in SignatureTree(token_sets, 70, sides).links()
        )
        == expected
    )


def test_connects_near_duplicates_without_enumerating_all_pairs():
    token_sets = [np.append(np.arange(100), 1000 + n) for n in range(2000)]
    assert (
        len(
            list(SignatureTree(token_sets, 80, np.full(2000, 3)).links(np.arange(2000)))
        )
        == 1999
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5000, n) for n in range(1000, 1500)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, other_id long")
    )
    expected = [
        (node, component_id)
        for node, component_id in brute_force.smallest_reachable(edges).items()
        if node != component_id
    ]
    assert values(collect_records(components_df), "id", "other_id") == sort_rows(
        expected
    )
