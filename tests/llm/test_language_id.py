"""Tests for rank-order language identification, using a brute-force reference and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from arrears.llm import queries
from arrears.llm.language_id import (
    filter_identified_languages,
    learn_profiles,
    with_languages,
)
from tests.llm.brute_force import sliding_windows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    values,
    with_conflicting_columns,
)
from tests.support import collect_records

# Synthetic languages that differ only in their alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijklé", "cc": "абвгде"}
TRAINING = [
    (language, random_text(seed, 60, alphabet))
    for language, alphabet in LETTERS.items()
    for seed in range(5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*TRAINING, (None, "zzz"), ("dd", None), ("ee", "123")]
    return learn_profiles(
        spark.createDataFrame(rows, "lang string, text string"), size=400
    )


def ranked_ngrams(texts, top_k):
    padded_words = [
        f" {word.lower()} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", text or "")
    ]
    counts = Counter(
        ngram
        for word in padded_words
        for n in (1, 2, 3)
        for ngram in sliding_windows(word, n)
        if ngram != " "
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]


def test_profiles_rank_ngrams_by_frequency_per_language(profiles):
    expected = {
        language: ranked_ngrams(
            [text for lang, text in TRAINING if lang == language], 400
        )
        for language in LETTERS
    }
    assert profiles.ngrams == expected


def test_predictions_minimize_out_of_place_distance_on_edge_cases(spark, profiles):
    rows = [
        *make_edge_case_rows(),
        (20, "12 + 34"),
        *[(21, random_text(9, 8, alphabet).title()) for alphabet in LETTERS.values()],
    ]
    result = collect_records(
        with_languages(with_conflicting_columns(make_documents(spark, rows)), profiles)
    )
    assert len(result) == len(rows)
    for row in result:
        doc_ngrams = ranked_ngrams([row["text"]], 300)
        distance, language = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 400
                    for rank, ngram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.ngrams.items()
        )
        expected = (
            (language, pytest.approx(1 - distance / 400 / len(doc_ngrams)))
            if doc_ngrams
            else ("und", 0.0)
        )
        assert (row["lang_pred"], row["score"]) == expected
    assert_conflicting_columns_preserved(result, replaced=["score"])


def test_filters_out_texts_without_letters_or_in_unknown_scripts(spark, profiles):
    docs_df = make_documents(
        spark,
        [
            (1, random_text(7, 5, LETTERS["cc"])),
            (2, None),
            (3, "1 2 3"),
            (4, random_text(7, 50, "αβγδε")),
        ],
    )
    assert values(
        collect_records(filter_identified_languages(docs_df, profiles)), "doc_id"
    ) == [(1,)]


def test_handles_empty_inputs(spark, profiles):
    assert collect_records(with_languages(make_documents(spark, []), profiles)) == []
    empty_profiles = learn_profiles(
        spark.createDataFrame([], "lang string, text string")
    )
    result = collect_records(
        with_languages(make_documents(spark, [(1, "words"), (2, None)]), empty_profiles)
    )
    assert values(result, "lang_pred", "score") == [("und", 0.0)] * 2


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    result = collect_records(queries.predicted_languages(spark, data_dir))
    labels = dict(read_sample_rows(data_dir, columns=["doc_id", "lang"]))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in result
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        >= 0.98
    )
