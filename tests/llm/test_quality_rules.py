"""Tests for text statistics against the brute-force reference, and for decision list accuracy on held-out data."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from arrears.llm import queries
from arrears.llm.decision_list import learn_decision_list
from arrears.llm.labels import is_held_out, sample_labelled_docs
from arrears.llm.quality_rules import learn_quality_rules, with_quality_verdicts
from tests.llm import brute_force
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

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_statistics(rows):
    return sort_rows(
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows
    )


def test_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = ~(
        (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.92)
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.05)
    decision_list = learn_decision_list(
        {name: column[:4000] for name, column in features.items()}, noisy_labels[:4000]
    )
    assert len(decision_list.rules) <= 3

    held_out_df = spark.createDataFrame(
        pd.DataFrame(features | {"truth": true_labels})[4000:]
    )
    prediction = decision_list.verdict({name: F.col(name) for name in features})
    assert held_out_df.where(prediction == F.col("truth")).count() >= 0.99 * 2000
    assert held_out_df.where(prediction != F.expr(str(decision_list))).count() == 0


def test_pruning_removes_all_rules_for_random_labels():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list(
            dict(zip("abc", rng.random((3, 3000)))), rng.random(3000) < 0.8
        ).rules
        == ()
    )


def test_sampling_respects_size_limit_and_skips_invalid_labels(spark):
    docs_df = make_documents(spark, [(n, "text") for n in range(50)])
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    assert values(
        collect_records(sample_labelled_docs(docs_df, labels_df, "quality")),
        "doc_id",
        "label",
    ) == [(1, True)]
    assert (
        sample_labelled_docs(
            docs_df, docs_df.withColumn("quality", F.lit(1)), "quality", max_labelled=7
        ).count()
        == 7
    )


def test_handles_edge_cases_without_labels(spark):
    rows = [*make_edge_case_rows(), (20, "a b\na b\r\n\n \n \na b\n<#> a b c a b c")]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    rules = learn_quality_rules(
        docs_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    result = collect_records(with_quality_verdicts(docs_df, rules))
    assert values(result, *STATISTICS_COLUMNS) == expected_statistics(rows)
    assert all(row["kept"] != row["base_failed"] for row in result)
    assert_conflicting_columns_preserved(result, replaced=["n_words", "rule"])
    assert (
        collect_records(with_quality_verdicts(make_documents(spark, []), rules)) == []
    )


def test_job_computes_exact_statistics_and_agrees_with_held_out_labels(spark, data_dir):
    result = collect_records(
        queries.quality_verdicts(spark, data_dir).withColumn("held_out", is_held_out())
    )
    assert values(result, *STATISTICS_COLUMNS) == expected_statistics(
        read_sample_rows(data_dir)
    )
    assert not any(row["kept"] for row in result if row["base_failed"])
    labels = dict(read_sample_rows(data_dir, "labels", ["doc_id", "quality"]))
    eval_rows = [
        row
        for row in result
        if row["held_out"] and not row["base_failed"] and row["doc_id"] in labels
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.97
    assert all(row["rule"] for row in eval_rows if not row["kept"])
