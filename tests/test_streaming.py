"""Test streaming jobs with a restart and a micro-batch replay between input batches."""

from datetime import datetime

import pytest

from arrears.features.history import (
    BUREAU,
    INSTALLMENTS,
    MAIN_STATUSES,
    PREVIOUS,
    build_bureau_profile,
    build_installment_profile,
    build_previous_profile,
)
from arrears.features.manifest import FeatureManifest
from arrears.features.table import feature_table
from arrears.functions.decisions import DECISION_COLUMNS, SERVICE_THRESHOLDS
from arrears.model.bundle import Bundle
from arrears.model.trees import TreeEnsemble
from arrears.serving.scorer import RESPONSE_COLUMNS, Scorer
from arrears.streaming import monitoring, profiles, scoring
from arrears.streaming.feed import ParquetStreamSource, create_stateful_session
from tests.samples import (
    SPARSE_HISTORY,
    NAN,
    TOY_BUNDLE,
    make_applicants,
    make_history,
    requests,
    make_table,
)
from tests.support import assert_same_rows, session_settings

SCORE_SCHEMA = "label bigint, score double, scored_at timestamp_ntz"
MONDAY = datetime(2024, 1, 1, 23, 59)
FRIDAY = datetime(2024, 3, 1, 0, 1)
EARLY_SCORES = [(1, 0.16, FRIDAY), (0, 0.1, MONDAY), (0, NAN, MONDAY)]
LATE_SCORES = [(None, 0.05, MONDAY), (1, 0.3, None)]


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(tmp_path):
    """Return a runner that starts the job anew for each batch, a tuple with one DataFrame per source.

    The last checkpoint commit is deleted between runs to simulate a crash just after the sink write.
    """

    def run_batches(start_job, *batches):
        for batch in batches:
            commits = sorted(
                (tmp_path / "output" / "checkpoint" / "commits").glob("[0-9]*")
            )
            for commit in commits[-1:]:
                commit.unlink()
                commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
            sources = [
                ParquetStreamSource(
                    str(tmp_path / f"feed-{i}"), df.schema, files_per_batch=1
                )
                for i, df in enumerate(batch)
            ]
            for source, df in zip(sources, batch, strict=True):
                df.coalesce(1).write.mode("append").parquet(source.path)
            start_job(*sources).awaitTermination()

    return run_batches


def listed(profile, rollup):
    return profile.select("sk_id_curr", *rollup.listed(profile))


def test_state_store_config_is_isolated_in_cloned_session(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        stateful_session = create_stateful_session(spark, 2)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, stateful_session)
    ] == ["8", "2"]
    assert stateful_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_streaming_installment_profiles_match_batch(spark, deliver, output_dir):
    rows = SPARSE_HISTORY["installments_payments"]
    early_df, late_df = (
        make_history(spark, installments_payments=batch).installments_payments
        for batch in (rows, rows[:2])
    )
    deliver(
        lambda source: profiles.start_installments_stream(spark, source, output_dir),
        (early_df,),
        (late_df,),
    )
    assert_same_rows(
        profiles.read_profiles(spark, output_dir, INSTALLMENTS),
        build_installment_profile(early_df.union(late_df)),
    )


def test_late_arriving_status_appears_in_existing_profiles(spark, deliver, output_dir):
    row_batches = (
        [(5, 1, 1.0, 1.0, 1.0, -1, 1.0, None)],
        SPARSE_HISTORY["previous_application"],
        [
            (1, 21, 9.0, 3.0, 1.0, -1, 6.0, "refused"),
            (None, 1, 1.0, 1.0, 1.0, -1, 1.0, "Lost"),
        ],
    )
    batches = [
        (make_history(spark, previous_application=rows).previous_application,)
        for rows in row_batches
    ]
    deliver(
        lambda source: profiles.start_previous_applications_stream(
            spark, source, output_dir
        ),
        *batches,
    )

    combined_df = make_history(
        spark, previous_application=sum(row_batches, [])
    ).previous_application
    expected = listed(
        build_previous_profile(combined_df, ["Approved", "Refused", "refused"]),
        PREVIOUS,
    )
    assert_same_rows(profiles.read_profiles(spark, output_dir, PREVIOUS), expected)


def test_bureau_stream_handles_out_of_order_credits_and_balances(
    spark, deliver, output_dir
):
    credits = SPARSE_HISTORY["bureau"]
    balances = SPARSE_HISTORY["bureau_balance"]
    shared_credit = [(7, 10, -5, 1.0, 1.0, 0.0, 0, "Closed", None)]
    row_batches = (([], balances[:1]), (credits, []), (shared_credit, balances[1:]))
    batches = [
        make_history(spark, bureau=credit_rows, bureau_balance=balance_rows)[:2]
        for credit_rows, balance_rows in row_batches
    ]
    deliver(
        lambda *sources: profiles.start_bureau_stream(spark, *sources, output_dir),
        *batches,
    )

    full_history = make_history(
        spark, bureau=credits + shared_credit, bureau_balance=balances
    )
    expected = listed(
        build_bureau_profile(*full_history[:2], ["Active", "Bad debt", "Closed"]),
        BUREAU,
    )
    assert_same_rows(profiles.read_profiles(spark, output_dir, BUREAU), expected)


def test_late_scores_aggregate_by_event_date_regardless_of_time_zone(
    spark, deliver, output_dir
):
    batches = [
        (make_table(spark, SCORE_SCHEMA, rows),) for rows in (EARLY_SCORES, LATE_SCORES)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(
            lambda source: monitoring.start_daily_decisions_stream(
                spark, source, output_dir
            ),
            *batches,
        )
    daily_df = monitoring.read_counts(spark, output_dir, monitoring.DAILY_DECISIONS)
    assert sorted(daily_df.collect()) == [
        (MONDAY.date(), 2, (0.1 + 0.05) / 2, 0, 1),
        (FRIDAY.date(), 1, 0.16, 1, 1),
    ]


def test_late_requests_aggregate_by_event_hour(spark, deliver, output_dir):
    row_batches = (
        [(MONDAY, '[{"a":1},{"c":"x"}]'), (FRIDAY, None)],
        [(MONDAY, "[]"), (MONDAY, '{"a":"1","c":"x"}')],
    )
    batches = [
        (make_table(spark, "received_at timestamp_ntz, payload string", rows),)
        for rows in row_batches
    ]
    manifest = TOY_BUNDLE.model.manifest
    deliver(
        lambda source: monitoring.start_request_outcomes_stream(
            spark, source, manifest, output_dir
        ),
        *batches,
    )
    hourly_df = monitoring.read_counts(spark, output_dir, monitoring.REQUEST_OUTCOMES)
    assert sorted(hourly_df.collect()) == [
        (MONDAY.date(), 23, 3, 1, 1, 1, 0, 2),
        (FRIDAY.date(), 0, 1, 0, 0, 0, 1, 0),
    ]


def test_responses_are_written_exactly_once(spark, deliver, output_dir, tmp_path):
    bundle_dir = str(tmp_path / "bundle")
    payloads = ['[{"a":1,"c":"x"},{"a":3}]', "{", '{"a":1}']
    TOY_BUNDLE.save(spark, bundle_dir)
    initial_df = requests(spark, payloads)
    retried_df = requests(spark, payloads, first_id=10)
    deliver(
        lambda source: scoring.start_request_scoring_stream(
            spark, bundle_dir, source, output_dir
        ),
        (initial_df,),
        (retried_df,),
    )
    expected = (
        Scorer(spark, TOY_BUNDLE)
        .answer(initial_df.union(retried_df))
        .select(*RESPONSE_COLUMNS)
    )
    assert_same_rows(scoring.read_responses(spark, output_dir), expected)


def test_application_features_are_written_exactly_once(spark, deliver, output_dir):
    history = make_history(spark, **SPARSE_HISTORY)
    early_df = make_applicants(spark, 1, 1, None)
    late_df = make_applicants(spark, 1, 3, 4)
    profiles_df = scoring.write_profiles(history, MAIN_STATUSES, output_dir)
    deliver(
        lambda source: scoring.start_application_features_stream(
            spark, source, profiles_df, output_dir
        ),
        (early_df,),
        (late_df,),
    )
    expected = feature_table(early_df.union(late_df), history, MAIN_STATUSES)
    assert_same_rows(
        scoring.read_application_output(spark, output_dir, scoring.FEATURES), expected
    )


def test_application_decisions_are_written_exactly_once(spark, deliver, output_dir):
    feature = "buro_status_never seen_count"
    split = {"feature_name": feature, "threshold": 0.5, "missing_left": False}
    tree = {1: split, 2: {"leaf_value": -3.0}, 3: {"leaf_value": 0.0}}
    model = TreeEnsemble((tree,), FeatureManifest((feature,), ()))
    scorer = Scorer(spark, Bundle(model, SERVICE_THRESHOLDS))
    history = make_history(spark, **SPARSE_HISTORY)
    early_df = make_applicants(spark, 1, 1, None)
    late_df = make_applicants(spark, 2, 3)
    profiles_df = scoring.write_profiles(history, scorer.manifest.statuses, output_dir)
    deliver(
        lambda source: scoring.start_application_decisions_stream(
            spark, source, profiles_df, scorer, output_dir
        ),
        (early_df,),
        (late_df,),
    )

    decisions_df = scoring.read_application_output(spark, output_dir, scoring.DECISIONS)
    expected = scorer.with_decisions(
        scorer.features_of(early_df.union(late_df), history)
    )
    assert_same_rows(decisions_df, expected.select("sk_id_curr", *DECISION_COLUMNS))
    assert dict(decisions_df.select("sk_id_curr", "prediction_f1").collect()) == {
        1: 0,
        2: 0,
        3: 1,
        None: 1,
    }
