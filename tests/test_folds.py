"""Tests for stratified fold assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.operators.folds import FOLDS, assign_folds, count_split_sizes
from arrears.plans.preparation import fold_splits, stratified_folds
from tests.support import assert_same_rows, collect_records, session_settings


def make_labelled_rows(spark, size, positives):
    return spark.range(size).select(
        "id", (F.col("id") < positives).cast("bigint").alias("label")
    )


def collect_fold_assignments(df, **options):
    return dict(
        assign_folds(df, "id", "label", **options).select("id", "fold").collect()
    )


@pytest.mark.parametrize(
    ("size", "positives"), [(0, 0), (3, 1), (14, 7), (1003, 92), (50, 0)]
)
def test_folds_are_balanced_within_each_class_and_overall(spark, size, positives):
    folds = collect_fold_assignments(make_labelled_rows(spark, size, positives))
    assert sorted(folds) == list(range(size))
    for row_ids in (range(size), range(positives), range(positives, size)):
        sizes = Counter(folds[row_id] for row_id in row_ids)
        assert set(sizes) <= set(FOLDS)
        assert (
            max(sizes[fold] for fold in FOLDS) - min(sizes[fold] for fold in FOLDS) <= 1
        )


def test_folds_depend_on_seed_but_not_partitioning_or_row_order(spark):
    df = make_labelled_rows(spark, 500, 40)
    folds = collect_fold_assignments(df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 101}):
        assert (
            collect_fold_assignments(df.orderBy(F.desc("id")).repartition(3)) == folds
        )
    assert collect_fold_assignments(df, seed=1) != folds
    assert 0.1 < sum(folds[i] == folds[i + len(FOLDS)] for i in range(495)) / 495 < 0.3


def test_split_sizes_include_empty_splits(spark):
    sizes = collect_records(
        count_split_sizes(
            assign_folds(make_labelled_rows(spark, 2, 1), "id", "label"), "label"
        )
    )
    assert sorted(row["n_rows"] for row in sizes if row["role"] == "valid") == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert sorted(row["n_defaults"] for row in sizes if row["role"] == "train") == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_stored_splits_contain_each_applicant_once(spark, rough_dir, tmp_path):
    sizes = fold_splits(spark, rough_dir, str(tmp_path))
    folds = stratified_folds(spark, rough_dir)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "features")).select(*folds.columns), folds
    )
    assert_same_rows(sizes, count_split_sizes(folds, "target"))
