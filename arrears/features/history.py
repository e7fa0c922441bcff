"""Per-applicant profiles aggregated from bureau credits, previous applications and installment payments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.concurrency import run_jobs_concurrently
from arrears.functions.arithmetic import positive_difference
from arrears.functions.columns import nan_to_null
from arrears.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small, join_lookup
from arrears.operators.pivot import StatusPivot
from arrears.operators.rollup import Measure, Rollup
from arrears.schema import APPLICANT_ID, CREDIT_ID, HistoryTables

CREDIT_STATUS = StatusPivot("credit_active", "buro_status_")
CONTRACT_STATUS = StatusPivot("name_contract_status", "prev_status_")

BALANCE = Rollup(
    CREDIT_ID,
    (
        Measure("months_balance_min", "min", "months_balance"),
        Measure("months_balance_max", "max", "months_balance"),
        Measure("months_balance_count", "count", "months_balance"),
    ),
)

BUREAU = Rollup(
    APPLICANT_ID,
    (
        Measure("buro_credit_count", "count", CREDIT_ID),
        Measure("buro_days_credit_mean", "mean", "days_credit"),
        Measure("buro_days_credit_min", "min", "days_credit"),
        Measure("buro_days_credit_max", "max", "days_credit"),
        Measure("buro_credit_sum_mean", "mean", "amt_credit_sum"),
        Measure("buro_credit_sum_sum", "sum", "amt_credit_sum"),
        Measure("buro_debt_mean", "mean", "amt_credit_sum_debt"),
        Measure("buro_debt_sum", "sum", "amt_credit_sum_debt"),
        Measure("buro_overdue_mean", "mean", "amt_credit_sum_overdue"),
        Measure("buro_day_overdue_max", "max", "credit_day_overdue"),
        Measure("buro_months_balance_count_mean", "mean", "months_balance_count"),
    ),
    CREDIT_STATUS,
)

PREVIOUS = Rollup(
    APPLICANT_ID,
    (
        Measure("prev_count", "count", "sk_id_prev"),
        Measure("prev_amt_application_mean", "mean", "amt_application"),
        Measure("prev_amt_credit_mean", "mean", "amt_credit"),
        Measure("prev_amt_annuity_mean", "mean", "amt_annuity"),
        Measure("prev_app_credit_ratio_mean", "mean", "app_credit_ratio"),
        Measure("prev_days_decision_mean", "mean", "days_decision"),
        Measure("prev_cnt_payment_mean", "mean", "cnt_payment"),
    ),
    CONTRACT_STATUS,
)

INSTALLMENTS = Rollup(
    APPLICANT_ID,
    (
        Measure("instal_count", "count", "sk_id_prev"),
        Measure("instal_payment_perc_mean", "mean", "payment_perc"),
        Measure("instal_payment_perc_min", "min", "payment_perc"),
        Measure("instal_payment_diff_mean", "mean", "payment_diff"),
        Measure("instal_payment_diff_sum", "sum", "payment_diff"),
        Measure("instal_dpd_mean", "mean", "dpd"),
        Measure("instal_dpd_max", "max", "dpd"),
        Measure("instal_dbd_mean", "mean", "dbd"),
        Measure("instal_amt_payment_mean", "mean", "amt_payment"),
    ),
)


class Statuses(NamedTuple):
    """The credit and contract statuses to pivot into count columns."""

    bureau: tuple[str, ...]
    previous: tuple[str, ...]

    @classmethod
    def discover(cls, bureau: DataFrame, previous: DataFrame) -> "Statuses":
        """Collect the distinct statuses that occur for any applicant in each table."""
        spark = bureau.sparkSession
        return cls(
            *run_jobs_concurrently(
                spark,
                lambda: BUREAU.statuses(bureau),
                lambda: PREVIOUS.statuses(previous),
            )
        )

    @classmethod
    def named_by(cls, features: Sequence[str]) -> "Statuses":
        """Extract the statuses from a model's feature names, whether or not they occur in the current data."""
        return cls(CREDIT_STATUS.named_by(features), CONTRACT_STATUS.named_by(features))


# The common statuses, for tables whose schema must not depend on the batch.
MAIN_STATUSES = Statuses(bureau=("Active", "Closed"), previous=("Approved", "Refused"))


def with_balance(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Join monthly balance aggregates to each credit; they are null for credits without balance records."""
    return join_lookup(
        nan_to_null(bureau), BALANCE.apply(nan_to_null(bureau_balance)), CREDIT_ID
    )


def with_credit_ratio(previous: DataFrame) -> DataFrame:
    """Append the ratio of the requested amount to the granted amount, or null if nothing was granted."""
    return nan_to_null(previous).withColumn(
        "app_credit_ratio", F.try_divide("amt_application", "amt_credit")
    )


def with_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Append the fraction paid, the shortfall, days past due (``dpd``) and days before due (``dbd``).

    All four are null for an unpaid installment, so it never counts as paid on time.
    """
    amount_paid = F.col("amt_payment")
    amount_due = F.col("amt_instalment")
    payment_day = F.col("days_entry_payment")
    due_day = F.col("days_instalment")
    return nan_to_null(payments).withColumns(
        {
            "payment_perc": F.try_divide(amount_paid, amount_due),
            "payment_diff": amount_due - amount_paid,
            "dpd": positive_difference(payment_day, due_day),
            "dbd": positive_difference(due_day, payment_day),
        }
    )


def build_bureau_profile(
    bureau: DataFrame, bureau_balance: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Aggregate monthly balances by credit, then credits by applicant."""
    return BUREAU.apply(with_balance(bureau, bureau_balance), statuses)


def build_previous_profile(previous: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Aggregate each applicant's previous applications, regardless of outcome."""
    return PREVIOUS.apply(with_credit_ratio(previous), statuses)


def build_installment_profile(payments: DataFrame) -> DataFrame:
    """Aggregate payment completeness and timeliness by applicant."""
    return INSTALLMENTS.apply(with_payment_behaviour(payments))


def prefilter_history(
    history: HistoryTables, applications: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> HistoryTables:
    """Filter the history tables to the given applicants without changing their profiles.

    Broadcast semi joins drop other applicants' rows during the scan, before any shuffle. If there are more than
    ``max_keys`` applicant or credit IDs, too many to broadcast, the tables that depend on them are left unfiltered.
    """
    applicant_ids = broadcast_if_small(applications.select(APPLICANT_ID), max_keys)
    if applicant_ids is None:
        return history
    bureau = history.bureau.join(applicant_ids, APPLICANT_ID, "semi")
    balance = history.bureau_balance
    credit_ids = broadcast_if_small(bureau.select(CREDIT_ID), max_keys)
    return HistoryTables(
        bureau=bureau,
        bureau_balance=(
            balance
            if credit_ids is None
            else balance.join(credit_ids, CREDIT_ID, "semi")
        ),
        previous_application=history.previous_application.join(
            applicant_ids, APPLICANT_ID, "semi"
        ),
        installments_payments=history.installments_payments.join(
            applicant_ids, APPLICANT_ID, "semi"
        ),
    )


def build_profiles(history: HistoryTables, statuses: Statuses) -> list[DataFrame]:
    """Build the bureau, previous-application and installment profiles, in feature table order."""
    return [
        build_bureau_profile(history.bureau, history.bureau_balance, statuses.bureau),
        build_previous_profile(history.previous_application, statuses.previous),
        build_installment_profile(history.installments_payments),
    ]


def get_profile_columns(statuses: Statuses) -> dict[str, str]:
    """Map each feature produced by ``build_profiles`` to its column name, in order."""
    columns: dict[str, str] = {}
    for rollup, pivot_statuses in (
        (BUREAU, statuses.bureau),
        (PREVIOUS, statuses.previous),
        (INSTALLMENTS, ()),
    ):
        columns |= {name: name for name in rollup.measure_names}
        columns |= {
            rollup.pivot.feature_name(status): rollup.pivot.column_name(status)
            for status in pivot_statuses
        }
    return columns
