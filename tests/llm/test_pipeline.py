"""End-to-end tests for the five pipeline stages, using targeted synthetic documents and edge cases."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from arrears.llm.batches import materialize
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records

ITEM = random_text(100, 30)
PASSAGE = random_text(101, 90)


def write_input_tables(spark, input_dir, rows):
    metadata_columns = {
        "lang": F.lit("xx"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    with_conflicting_columns(
        make_documents(spark, rows).withColumns(metadata_columns)
    ).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: random_text(n, 200) for n in range(1, 9)}
    dirty_texts = {
        10: "12345 67890",
        11: clean_texts[1],
        12: replace_random_words(clean_texts[2], 0, 2),
        13: f"{random_text(13, 100)}<{PASSAGE}",
        14: f"{random_text(14, 100)}>{PASSAGE}",
        15: PASSAGE,
        16: f"{random_text(16, 100)} {ITEM}",
    }
    input_dir = write_input_tables(spark, tmp_path, (clean_texts | dirty_texts).items())
    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), name))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids_by_stage = [{row["doc_id"] for row in collect_records(df)} for df in stage_dfs]
    assert [before - after for before, after in pairwise(ids_by_stage)] == [
        {10},
        {11, 12},
        {15},
        {16},
        set(),
    ]
    expected_texts = clean_texts | {
        13: f"{random_text(13, 100)}<",
        14: f"{random_text(14, 100)}>",
    }
    expected = {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    assert {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in collect_records(stage_dfs[-2])
    } == expected


@pytest.mark.parametrize(
    ("rows", "survivors"), [(make_edge_case_rows(), {4, 6, 7, 8, 9, None}), ([], set())]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows, survivors):
    packed_ids = {
        row["doc_id"]
        for row in collect_records(
            corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, rows))
        )
    }
    assert (
        survivors
        <= packed_ids
        <= {doc_id for doc_id, _ in rows} - {1, 2, 3, 10, 11, 13, 2**62}
    )


def test_repeated_passage_below_byte_threshold_is_kept_only_in_first_document(
    spark, tmp_path
):
    passage = " ".join(f"w{n}" for n in range(60))
    assert len(passage) < 400
    texts = {
        n: f"{random_text(n, 80)} {passage} {random_text(n + 10, 80)}"
        for n in (1, 2, 3)
    }
    input_dir = write_input_tables(spark, tmp_path, texts.items())
    deduplicated_df = corpus_pipeline.cut_repeated_strings(
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    expected = {
        n: text if n == 1 else text.replace(passage, "") for n, text in texts.items()
    }
    assert {
        row["doc_id"]: row["text"] for row in collect_records(deduplicated_df)
    } == expected
