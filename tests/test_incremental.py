"""Tests for batch logs, upserts, and merging incremental batches into the stored feature table."""

import pytest

from arrears.features.history import PREVIOUS, build_previous_profile, with_credit_ratio
from arrears.features.incremental import FeatureStore
from arrears.features.table import feature_table
from arrears.operators.joins import MAX_PUSHED_KEYS
from arrears.sources.batches import BatchLog, UpsertTable
from tests.samples import SPARSE_HISTORY, make_applicants, make_history, make_table
from tests.support import assert_same_rows, collect_by_key

# A new status for applicant 3, a balance record for applicant 2's credit, and a payment by an unknown applicant.
INCREMENTAL_BATCH = {
    "bureau": [(3, 99, -2, 70.0, 7.0, 0.0, 1, "active", None)] * 2,
    "bureau_balance": [(12, 0)],
    "installments_payments": [(77, 1, 1.0, 1.0, -1, -1)],
}
ALL_HISTORY = {
    name: rows + INCREMENTAL_BATCH.get(name, [])
    for name, rows in SPARSE_HISTORY.items()
}


@pytest.fixture
def feature_store(spark, tmp_path):
    features = FeatureStore(spark, str(tmp_path))
    features.create(
        make_applicants(spark, 1, 2, 3, 4), make_history(spark, **SPARSE_HISTORY)
    )
    return features


def assert_merged(spark, features):
    expected_df = feature_table(
        make_applicants(spark, 1, 2, 3, 4), make_history(spark, **ALL_HISTORY)
    )
    stored_df = features.read()
    assert stored_df.columns == [*expected_df.columns, "last_delivery"]
    assert_same_rows(stored_df.drop("last_delivery"), expected_df)
    assert dict(stored_df.select("sk_id_curr", "last_delivery").collect()) == {
        1: 0,
        2: 5,
        3: 5,
        4: 0,
    }


def test_refresh_is_idempotent(spark, feature_store):
    feature_store.refresh(5, make_history(spark, **INCREMENTAL_BATCH))
    feature_store.refresh(5, make_history(spark, **INCREMENTAL_BATCH))
    assert_merged(spark, feature_store)

    with pytest.raises(ValueError, match="older"):
        feature_store.refresh(4, make_history(spark))
    with pytest.raises(FileExistsError):
        feature_store.create(make_applicants(spark, 1), make_history(spark))


def test_interrupted_refresh_leaves_features_unchanged_and_can_be_retried(
    spark, feature_store, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    original_rows = collect_by_key(feature_store.read(), "sk_id_curr")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "write", interrupt_write)
        feature_store.refresh(5, make_history(spark, **INCREMENTAL_BATCH))
    assert collect_by_key(feature_store.read(), "sk_id_curr") == original_rows

    with pytest.raises(ValueError, match="delivery 5 was interrupted"):
        feature_store.refresh(6, make_history(spark))
    feature_store.refresh(5, make_history(spark, **INCREMENTAL_BATCH))
    assert_merged(spark, feature_store)


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 10, 11]:
        updates = {batch_id % 3: batch_id, 100 + batch_id: batch_id}
        table.write(
            batch_id, make_table(spark, "key int, value int", list(updates.items()))
        )
        expected |= updates
        assert sorted(table.read().select("key", "value").collect()) == sorted(
            expected.items()
        )
    assert (tmp_path / "snapshot-10").exists()


def test_log_instance_deletes_only_its_own_snapshots(spark, tmp_path):
    for batch_ids in (range(2), range(2, 7)):
        log = BatchLog(spark, str(tmp_path), snapshot_every=1)
        for batch_id in batch_ids:
            log.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert sorted(path.name for path in tmp_path.glob("snapshot-*")) == [
        "snapshot-1",
        "snapshot-5",
        "snapshot-6",
    ]
    assert log.read().count() == 7


def test_single_key_lookup_scans_small_fraction_of_log(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), key="key")
    log.write(
        0,
        spark.range(0, 2_000_000, numPartitions=2).selectExpr(
            "id * 7919 % 500000 AS key"
        ),
    )
    matched_df = log.lookup(spark.range(77, 78).toDF("key"))
    assert matched_df.collect() == [(77,)] * 4
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.05 * 2_000_000
    assert (
        log.lookup(spark.range(2 * MAX_PUSHED_KEYS).toDF("key")).count()
        == 8 * MAX_PUSHED_KEYS
    )


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read()
    log.write(0, spark.range(3))
    (tmp_path / "batch-1").mkdir()
    (tmp_path / "batch-1" / "part-0.parquet").write_text(
        "made-up remains of an interrupted write"
    )
    assert (log.last(), log.read().count()) == (0, 3)


def test_merged_partial_aggregates_match_full_aggregation(spark, tmp_path):
    rows = SPARSE_HISTORY["previous_application"] * 2
    log = BatchLog(spark, str(tmp_path), PREVIOUS.merge, snapshot_every=3)
    for batch_id, row in enumerate(rows):
        batch_df = make_history(spark, previous_application=[row]).previous_application
        log.write(batch_id, PREVIOUS.subtotals(with_credit_ratio(batch_df)))
    statuses = PREVIOUS.statuses(log.read())
    full_df = make_history(spark, previous_application=rows).previous_application
    assert_same_rows(
        PREVIOUS.finish(log.read(), statuses), build_previous_profile(full_df, statuses)
    )
