"""Test physical plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arrears.features.history import MAIN_STATUSES, prefilter_history
from arrears.features.table import feature_table
from arrears.operators.joins import join_lookup, filter_by_keys
from arrears.operators.running import (
    BUCKET,
    choose_bucket_count,
    estimate_quantile_bounds,
    with_range_bucket,
)
from arrears.plans.evaluation import threshold_sweep
from arrears.serving.scorer import Scorer
from arrears.sources.tables import read_history, read_table
from arrears.sources.workspace import new_temp_path, get_checkpoint_root
from arrears.streaming.scoring import write_profiles
from tests.samples import TOY_BUNDLE, make_applicants, make_history, requests
from tests.support import get_executed_plan, session_settings

PARQUET_PAGE_ROWS = 20_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_triggers_skew_join(spark, hot_key):
    join_key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(60_000).select(
        join_key.alias("key"), F.md5(F.hex("id")).alias("load")
    )
    lookup_df = spark.range(60_000).groupBy((F.col("id") % 30_000).alias("key")).count()
    with session_settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_df, lookup_df, "key")
        )


def test_feature_table_shuffles_each_input_once(spark, tiny_dir):
    with session_settings(spark, NO_BROADCAST_CONF):
        applications_df = read_table(spark, tiny_dir, "application_train")
        plan = get_executed_plan(
            feature_table(
                applications_df, read_history(spark, tiny_dir), unique_ids=True
            )
        )
    assert len(re.findall(r"Exchange hashpartitioning\(sk_id_curr", plan)) == 4
    assert plan.count("FileScan") == 5
    assert "lender_note" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("max_keys", "sizes"), [(3, [3, 3, 1, 1]), (2, [3, 6, 1, 1]), (1, [6, 6, 2, 2])]
)
def test_history_is_prefiltered_only_within_key_limit(spark, max_keys, sizes):
    history = make_history(
        spark,
        bureau=[
            (credit_id % 2, credit_id, -5, 1.0, 1.0, 0.0, 0, "Closed", None)
            for credit_id in range(6)
        ],
        bureau_balance=[(credit_id, 0) for credit_id in range(6)],
        previous_application=[
            (applicant_id, 1, 1.0, 1.0, 1.0, -1, 1.0, None) for applicant_id in (0, 1)
        ],
        installments_payments=[
            (applicant_id, 1, 1.0, 1.0, -1, -1) for applicant_id in (0, 1)
        ],
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        filtered_history = prefilter_history(
            history, make_applicants(spark, 1, None), max_keys
        )
        assert [df.count() for df in filtered_history] == sizes
        assert not any(
            "hashpartitioning" in get_executed_plan(df) for df in filtered_history
        )


def test_single_key_lookup_skips_most_profile_rows(spark, tmp_path):
    history = make_history(spark, installments_payments=[(0, 1, 1.0, 1.0, -1, -1)])
    applicant_ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(600_000)))
    history = history._replace(
        installments_payments=history.installments_payments.withColumn(
            "sk_id_curr", applicant_ids
        )
    )
    matched_df = filter_by_keys(
        write_profiles(history, MAIN_STATUSES, str(tmp_path)),
        spark.range(300_000, 300_001),
        "sk_id_curr",
    )
    assert [row.instal_count for row in matched_df.collect()] == [1]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= PARQUET_PAGE_ROWS * len(matched_df.inputFiles())
        < 200_000
    )


def test_range_buckets_stay_balanced_for_skewed_and_tied_scores(spark):
    score = F.when(F.col("id") % 3 == 0, 1e-9).otherwise(F.pow(F.rand(1), 20))
    scores_df = spark.range(300_000).select(score.alias("score"))
    bucketed_df = with_range_bucket(
        scores_df, "score", estimate_quantile_bounds(scores_df, "score")
    ).distinct()
    max_bucket_size = bucketed_df.groupBy(BUCKET).count().agg(F.max("count")).first()[0]
    assert max_bucket_size < 2 * 300_000 / choose_bucket_count(spark)


def test_threshold_sweep_reads_two_columns_in_one_scan(spark, tiny_dir):
    plan = get_executed_plan(threshold_sweep(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "ReadSchema: struct<label:bigint,score:double>" in plan


def test_request_scoring_parses_once_without_shuffle(spark):
    results_df = Scorer(spark, TOY_BUNDLE).answer(requests(spark, ["{}"]))
    plan = get_executed_plan(results_df.filter("outcome = 'ok'"))
    assert plan.count("judge_payloads(") == 1 and "Exchange" not in plan


def test_temp_paths_are_under_checkpoint_root(spark):
    assert new_temp_path(spark, "job").startswith(get_checkpoint_root(spark))
    assert get_checkpoint_root(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
