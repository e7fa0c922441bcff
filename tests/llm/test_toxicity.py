"""Tests for fuzzy lexicon matching (against brute force), context scoring and held-out accuracy. Insults are synthetic."""

import random

import numpy as np

from arrears.llm import queries
from arrears.llm.fuzzy_trie import LexiconTrie, allowed_edits
from arrears.llm.toxicity import ToxicityModel, with_toxicity
from arrears.llm.toxicity_training import learn_toxicity
from tests.llm.brute_force import edit_distances
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_records, roc_auc

MODEL = ToxicityModel.of_terms(["numbskull", "dolt", "blockhead*"], innocent=["bolt"])


def classify_texts(spark, model, texts):
    return {
        row["text"]: row
        for row in collect_records(
            with_toxicity(make_documents(spark, enumerate(texts)), model)
        )
    }


def test_trie_matches_exactly_the_words_within_allowed_edit_distance():
    rng = random.Random(0)

    def random_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    terms = sorted(
        {random_word(12) + rng.choice(["", "", "*"]) for _ in range(60)}
        | {"a" * 48, "a" * 47 + "*"}
    )
    words = ["", "a" * 50, "a" * 51, "a" * 500, *(random_word(14) for _ in range(300))]
    expected = []
    for word_index, word in enumerate(words):
        for term_index, term in enumerate(terms):
            distances = edit_distances(term.rstrip("*"), word)
            if (
                edits := min(distances) if term.endswith("*") else distances[-1]
            ) <= allowed_edits(term):
                expected.append([word_index, term_index, edits])
    assert sorted(LexiconTrie(terms).matches(words).T.tolist()) == expected


def test_flags_misspelled_and_obfuscated_terms_but_not_similar_benign_words(spark):
    abusive_texts = [
        "what a NUMBSKULL!!",
        "what a nmbskul",
        "what a d0lt",
        "what a d*lt",
        "such bl@ckheads***",
    ]
    result = classify_texts(
        spark,
        MODEL,
        [*abusive_texts, "tighten the bolt", "a numb skull", "a colder day"],
    )
    assert [text for text, row in result.items() if row["predicted"]] == abusive_texts
    assert [result[text]["n_misspelled"] for text in abusive_texts] == [0, 1, 1, 1, 1]


def test_context_distinguishes_quotation_from_abuse(spark):
    quoted_texts = [
        'they shouted "you dolt" and left',
        "they shouted “you dolt” and left",
        "> you dolt",
        "the word dolt",
    ]
    abusive_texts = [
        "you dolt",
        "what a dolt",
        '"hello" dolt "bye"',
        'an open " mark\nwhat a dolt "',
        "> hello\nwhat a dolt",
    ]
    result = classify_texts(spark, MODEL, quoted_texts + abusive_texts)
    assert [
        (result[text]["predicted"], result[text]["n_quoted"]) for text in quoted_texts
    ] == [(0, 1)] * len(quoted_texts)
    assert [
        (result[text]["predicted"], result[text]["n_quoted"]) for text in abusive_texts
    ] == [(1, 0)] * len(abusive_texts)
    assert result["you dolt"]["score"] > result["what a dolt"]["score"]


def test_learned_lexicon_matches_unseen_spellings_without_overfitting_to_near_duplicates(
    spark,
):
    base_text = f"{random_text(0, 200)} numbskull numbskull"
    rows = [
        (n, random_text(n, 40) + " numbskull" * (n % 10 == 0)) for n in range(1, 300)
    ]
    rows += [(1000 + 10 * n, replace_random_words(base_text, n, 1)) for n in range(30)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = learn_toxicity(make_documents(spark, rows), labels_df)
    assert list(model.lexicon) == ["numbskull"]
    result = classify_texts(
        spark, model, [f"{random_text(500, 40)} numbsku1l", random_text(0, 200)]
    )
    assert [row["predicted"] for row in result.values()] == [1, 0]


def test_handles_edge_cases_and_detects_abuse_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "calm " * 300_000 + "you numbskull, you dolt, you blockhead"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result = collect_records(
        with_toxicity(docs_df, ToxicityModel.of_terms(["numbskull", "blockhead"]))
    )
    assert len(result) == len(rows) and all(0 < row["score"] < 1 for row in result)
    assert [row["doc_id"] for row in result if row["predicted"]] == [20]
    assert_conflicting_columns_preserved(result, replaced=["score"])

    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (6, 0), (7, None), (None, 1), (11, 0)],
        "doc_id long, toxic int",
    )
    assert learn_toxicity(docs_df, labels_df).lexicon == {}


def test_handles_empty_inputs(spark):
    model = learn_toxicity(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert classify_texts(spark, model, []) == {}
    assert classify_texts(spark, model, ["you dolt"])["you dolt"]["predicted"] == 0


def test_job_meets_auc_and_accuracy_thresholds_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir, "labels", ["doc_id", "toxic"]))
    held_out_rows = collect_records(
        queries.toxicity_scores(spark, data_dir).filter("held_out")
    )
    eval_rows = [row for row in held_out_rows if row["doc_id"] in labels]
    assert (
        roc_auc(
            [labels[row["doc_id"]] for row in eval_rows],
            [row["score"] for row in eval_rows],
        )
        >= 0.9
    )
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
