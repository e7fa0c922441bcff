"""Test the feature table against manually verified values."""

import pytest

from arrears.features.application import APPLICATION_FEATURES, with_application_features
from arrears.features.history import (
    BUREAU,
    CREDIT_STATUS,
    Statuses,
    get_profile_columns,
    with_balance,
    with_payment_behaviour,
)
from arrears.features.manifest import FeatureManifest, MissingColumnsError
from arrears.features.table import (
    build_feature_overview,
    feature_table,
    build_combined_profiles,
    with_combined_profiles,
)
from arrears.plans.features import build_feature_table
from arrears.schema import HistoryTables
from arrears.sources.tables import store
from tests.samples import (
    APPLICATION,
    SPARSE_HISTORY,
    NAN,
    make_applicants,
    make_applications,
    make_history,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    session_settings,
)

EDGE_CASE_STATUSES = [
    "",
    "ACTIVE",
    "Active",
    "Active ",
    "a`b.c (d)",
    "active",
    "é",
    "é",
    "～",
    "\U0001f600",
]


def make_credit_row(applicant_id, status):
    return (applicant_id, 10, -1, 1.0, 1.0, 0.0, 0, status, None)


def test_computes_all_features_for_typical_applicant(spark):
    history = make_history(
        spark,
        bureau=[(1, 10, -500, 100000.0, 50000.0, 0.0, 0, "Active", None)],
        bureau_balance=[(10, -1)],
        previous_application=[
            (1, 20, 200000.0, 180000.0, 10000.0, -200, 24.0, "Approved")
        ],
        installments_payments=[(1, 20, 10000.0, 10000.0, -30, -30)],
    )
    (row,) = collect_records(feature_table(make_applicants(spark, 1), history))

    assert list(row) == [
        *APPLICATION,
        *get_profile_columns(Statuses(("Active",), ("Approved",))),
        *APPLICATION_FEATURES,
    ]
    bureau = [1, -500, -500, -500, 100000, 100000, 50000, 50000, 0, 0, 1, 1]
    previous = [1, 200000, 180000, 10000, 1.111111, -200, 24, 1]
    installments = [1, 1, 1, 0, 0, 0, 0, 0, 10000]
    derived = [
        5.0,
        0.25,
        20.0,
        0.9,
        49999.975,
        29.998631,
        4.999316,
        0.166651,
        0.6,
        0.5,
        0.7,
        0.1,
    ]
    expected = [*APPLICATION.values(), *bureau, *previous, *installments, *derived]
    assert list(row.values()) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (
            {"amt_income_total": 0.0},
            {"credit_income_ratio": 5e11, "income_per_person": 0.0},
        ),
        ({"amt_income_total": -1e-6}, {"credit_income_ratio": None}),
        (
            {"amt_annuity": NAN},
            {
                "amt_annuity": None,
                "annuity_income_ratio": None,
                "credit_annuity_ratio": None,
            },
        ),
        ({"days_employed": 0}, {"employed_years": None, "employed_age_ratio": None}),
        ({"days_employed": 400000}, {"days_employed": 400000, "employed_years": None}),
        ({"days_birth": -(2**63)}, {"age_years": 2**63 / 365.25}),
        (
            {"ext_source_1": 0.2, "ext_source_2": NAN, "ext_source_3": 0.6},
            {
                "ext_source_mean": 0.4,
                "ext_source_min": 0.2,
                "ext_source_max": 0.6,
                "ext_source_std": 0.08**0.5,
            },
        ),
        (
            {"ext_source_1": None, "ext_source_3": None},
            {"ext_source_mean": 0.6, "ext_source_std": None},
        ),
        (
            {"ext_source_1": None, "ext_source_2": None, "ext_source_3": None},
            {
                "ext_source_mean": None,
                "ext_source_min": None,
                "ext_source_max": None,
                "ext_source_std": None,
            },
        ),
    ],
)
def test_derived_column_edge_cases(spark, change, expected):
    (row,) = collect_records(
        with_application_features(
            make_applications(spark, change).drop("sk_id_curr", "target")
        )
    )
    assert {name: row[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("unique_ids", [False, True])
def test_aggregates_history_with_missing_values(spark, unique_ids):
    features = feature_table(
        make_applicants(spark, 1, 2, 3, 4),
        make_history(spark, **SPARSE_HISTORY),
        unique_ids=unique_ids,
    )
    rows = collect_by_key(features, "sk_id_curr")
    expected = {
        "buro_credit_count": [2, 1, 1, None],
        "buro_credit_sum_sum": [4000, 500, 0, None],
        "buro_debt_mean": [None, 100, None, None],
        "buro_debt_sum": [0, 100, 0, None],
        "buro_months_balance_count_mean": [2, 0, None, None],
        "buro_status_Active_count": [1, 1, None, None],
        CREDIT_STATUS.column_name("Bad debt"): [1, 0, None, None],
        "prev_count": [2, 0, None, None],
        "prev_amt_credit_mean": [25, 0, None, None],
        "prev_app_credit_ratio_mean": [2, None, None, None],
        "prev_status_Approved_count": [1, 0, None, None],
        "prev_status_Refused_count": [1, 1, None, None],
        "instal_count": [3, 1, None, None],
        "instal_payment_perc_mean": [0.5, None, None, None],
        "instal_payment_diff_sum": [40, 0, None, None],
        "instal_dpd_mean": [5, None, None, None],
        "instal_dbd_mean": [2, None, None, None],
    }
    assert {
        name: [rows[applicant_id][name] for applicant_id in (1, 2, 3, 4)]
        for name in expected
    } == expected
    assert CREDIT_STATUS.counted_in(features) == ("Active", "Bad debt")


def test_preserves_rows_with_duplicate_and_null_ids(spark):
    history = make_history(spark, **SPARSE_HISTORY)
    applications = make_applicants(spark, 1, 1, None, None, 4)
    statuses = Statuses.discover(history.bureau, history.previous_application)
    features = feature_table(applications, history, statuses)

    counts = [
        (row["sk_id_curr"], row["buro_credit_count"])
        for row in collect_records(features)
    ]
    assert sorted(counts, key=str) == [
        (1, 2),
        (1, 2),
        (4, None),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        with_combined_profiles(
            applications, build_combined_profiles(history, statuses)
        ),
        features,
    )


def test_statuses_round_trip_exactly_through_parquet(spark, tmp_path):
    credits = [
        make_credit_row(1, status)
        for n, status in enumerate(EDGE_CASE_STATUSES, start=1)
        for _ in range(n)
    ]
    store(
        feature_table(make_applicants(spark, 1), make_history(spark, bureau=credits)),
        str(tmp_path / "features"),
    )
    stored_df = spark.read.parquet(str(tmp_path / "features"))

    (row,) = collect_records(build_feature_overview(stored_df))
    assert row["buro_status_counts"] == [
        {"status": s, "n": n} for n, s in enumerate(EDGE_CASE_STATUSES, start=1)
    ]
    assert row["prev_status_counts"] is None
    assert FeatureManifest.of_table(stored_df).statuses == Statuses(
        tuple(EDGE_CASE_STATUSES), ()
    )


def test_explicit_statuses_override_discovery(spark):
    history = make_history(
        spark, bureau=[make_credit_row(1, "Sold"), make_credit_row(2, None)]
    )
    rows = collect_by_key(
        feature_table(make_applicants(spark, 1, 2), history, Statuses(("Active",), ())),
        "sk_id_curr",
    )
    assert [
        rows[applicant_id]["buro_status_Active_count"] for applicant_id in (1, 2)
    ] == [0, None]
    assert "buro_status_Sold_count" not in rows[1]


def test_status_lists_and_cells_support_high_cardinality(spark):
    statuses = sorted(f"status {i}" for i in range(10_500))
    history = make_history(
        spark,
        bureau=[
            *(make_credit_row(1, status) for status in statuses),
            make_credit_row(2, statuses[7]),
            make_credit_row(3, None),
        ],
    )
    profiles = collect_by_key(
        BUREAU.apply_listed(with_balance(*history[:2]), BUREAU.seen(history.bureau)),
        "sk_id_curr",
    )
    assert profiles[2]["buro_status_counts"] == [
        {"status": status, "n": status == statuses[7]} for status in statuses
    ]
    assert profiles[3]["buro_status_counts"] is None
    assert BUREAU.status_cells(history.bureau).selectExpr(
        "count(*)", "sum(n)"
    ).first() == (21_000, 10_501)


def test_raises_when_statuses_exceed_pivot_limit(spark):
    history = make_history(
        spark, bureau=[make_credit_row(1, status) for status in EDGE_CASE_STATUSES]
    )
    with session_settings(spark, {"spark.sql.pivotMaxValues": 3}), pytest.raises(
        ValueError, match="credit_active"
    ):
        BUREAU.statuses(history.bureau)


def test_day_difference_overflow_does_not_raise(spark):
    payments = make_history(
        spark, installments_payments=[(1, 1, 1.0, 1.0, 2**63 - 1, -5)]
    ).installments_payments
    (row,) = collect_records(with_payment_behaviour(payments))
    assert (row["dpd"], row["dbd"]) == (None, 0)


@pytest.mark.parametrize("unique_ids", [False, True])
def test_accepts_uppercase_columns_in_any_order(spark, unique_ids):
    def reverse_and_uppercase_columns(df):
        return df.select(*reversed(df.columns)).toDF(
            *[name.upper() for name in reversed(df.columns)]
        )

    applications = make_applicants(spark, 1, 2)
    history = make_history(spark, **SPARSE_HISTORY)
    features = feature_table(
        reverse_and_uppercase_columns(applications),
        HistoryTables(*map(reverse_and_uppercase_columns, history)),
        unique_ids=unique_ids,
    )

    assert (
        features.columns[: len(applications.columns)]
        == reverse_and_uppercase_columns(applications).columns
    )
    assert not {"SK_ID_CURR", "TARGET"} & set(
        FeatureManifest.of_table(features).features
    )
    assert_same_rows(
        features.toDF(*reversed(applications.columns), *features.columns[12:]),
        feature_table(applications, history),
    )


def test_manifest_lists_numeric_features_first_and_excludes_unsupported_types(spark):
    applications = make_applications(
        spark, {"housing": "Own flat", "paperless": True, "cnt_children": 1}
    )
    history = make_history(spark, **SPARSE_HISTORY)
    manifest = FeatureManifest.of_table(feature_table(applications, history))

    assert manifest.features[-2:] == ("ext_source_std", "housing")
    assert manifest.categorical == ("housing",)
    assert "buro_status_Bad debt_count" in manifest.numeric
    assert not {"paperless", "sk_id_curr", "target"} & set(manifest.features)
    assert manifest == FeatureManifest.of_applications(applications, manifest.statuses)

    with pytest.raises(MissingColumnsError) as exc_info:
        manifest.check_applications(
            applications.drop("housing", "amt_credit", "sk_id_curr", "cnt_children")
        )
    assert exc_info.value.columns == [
        "amt_credit",
        "cnt_children",
        "housing",
        "sk_id_curr",
    ]


def test_rerun_overwrites_stored_table(spark, tiny_dir, tmp_path):
    build_feature_table(spark, tiny_dir, str(tmp_path))
    build_feature_table(spark, tiny_dir, str(tmp_path))
    source_df = spark.read.parquet(f"{tiny_dir}/application_train.parquet")
    stored_df = spark.read.parquet(str(tmp_path / "features"))
    assert stored_df.count() == source_df.count()
    assert stored_df.columns[: len(source_df.columns)] == source_df.columns
