"""Jobs that derive features from the application and history tables."""

from pyspark.sql import DataFrame, SparkSession

from arrears.features.application import (
    APPLICATION_FEATURES,
    APPLICATION_INPUTS,
    with_application_features,
)
from arrears.features.history import (
    BALANCE,
    BUREAU,
    MAIN_STATUSES,
    PREVIOUS,
    build_installment_profile,
    with_balance,
    with_credit_ratio,
    with_payment_behaviour,
)
from arrears.features.table import (
    build_feature_overview,
    feature_table,
    build_main_status_overview,
)
from arrears.schema import APPLICANT_ID, TARGET
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "application_features",
    "balance_rollup",
    "build_feature_table",
    "bureau_rollup",
    "bureau_status_counts",
    "bureau_with_balance",
    "installment_rollup",
    "new_applicant_features",
    "payment_behaviour",
    "previous_credit_ratio",
    "previous_rollup",
    "previous_status_counts",
]


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for labelled applicants, with one column per status, and return its overview."""
    output_dir = output_dir or new_temp_path(spark, "feature-table")
    applications = ensure_parallelism(read_table(spark, data_dir, "application_train"))
    features = feature_table(
        applications, read_history(spark, data_dir), unique_ids=True
    )
    return build_feature_overview(store(features, f"{output_dir}/features"))


def new_applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for new applicants, counting only the main statuses so all batches share a schema."""
    applications = read_table(spark, data_dir, "application_new")
    return build_main_status_overview(
        feature_table(applications, read_history(spark, data_dir), MAIN_STATUSES)
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled applicant's affordability, age and external score features with their input columns."""
    features = with_application_features(
        read_table(spark, data_dir, "application_train")
    )
    return features.select(
        APPLICANT_ID, TARGET, *APPLICATION_INPUTS, *APPLICATION_FEATURES
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its payment ratio, shortfall, and days late or early."""
    return with_payment_behaviour(read_table(spark, data_dir, "installments_payments"))


def previous_credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application with the ratio of the requested amount to the granted amount."""
    return with_credit_ratio(read_table(spark, data_dir, "previous_application"))


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month, last month and count of balance records for each bureau credit."""
    return BALANCE.apply(read_table(spark, data_dir, "bureau_balance"))


def bureau_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau credit to its monthly balance aggregates."""
    return with_balance(
        read_table(spark, data_dir, "bureau"),
        read_table(spark, data_dir, "bureau_balance"),
    )


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credits by applicant, with a count for each status in the data."""
    bureau = read_table(spark, data_dir, "bureau")
    return BUREAU.apply_listed(
        with_balance(bureau, read_table(spark, data_dir, "bureau_balance")),
        BUREAU.seen(bureau),
    )


def bureau_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bureau credits by applicant and status."""
    return BUREAU.status_cells(read_table(spark, data_dir, "bureau"))


def previous_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications by applicant, with a count for each status in the data."""
    previous = read_table(spark, data_dir, "previous_application")
    return PREVIOUS.apply_listed(with_credit_ratio(previous), PREVIOUS.seen(previous))


def previous_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previous applications by applicant and status."""
    return PREVIOUS.status_cells(read_table(spark, data_dir, "previous_application"))


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payments for each applicant with payment history."""
    return build_installment_profile(
        read_table(spark, data_dir, "installments_payments")
    )
