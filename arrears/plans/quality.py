"""Jobs that report on history data quality and the predictive power of each feature."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.manifest import FeatureManifest
from arrears.features.table import feature_table
from arrears.functions.arithmetic import round_half_away
from arrears.operators.integrity import get_distinct_keys, build_integrity_report
from arrears.operators.joins import join_lookup, join_unique
from arrears.operators.ranking import has_score, compute_ranking_metrics
from arrears.schema import APPLICANT_ID, CREDIT_ID, TARGET
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = ["feature_ranking_power", "history_coverage", "key_integrity_report"]

_COVERAGE_FLAGS = ("has_bureau", "has_balance", "has_previous", "has_installments")

# Round feature values before ranking so that floating-point summation order does not affect ties.
_RANKING_DECIMALS = 6


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per history table, the rows that rollups drop, never use or double-count, and the most frequent key."""
    history = read_history(spark, data_dir)
    train_applications, new_applications = (
        read_table(spark, data_dir, name)
        for name in ("application_train", "application_new")
    )
    applicants = train_applications.select(APPLICANT_ID).union(
        new_applications.select(APPLICANT_ID)
    )
    reports = []
    for name, table in history._asdict().items():
        parent_table, join_key = (
            (history.bureau, CREDIT_ID)
            if name == "bureau_balance"
            else (applicants, APPLICANT_ID)
        )
        reports.append(
            build_integrity_report(table, parent_table, join_key).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and default rate of labelled applicants for each combination of history sources."""
    history = read_history(spark, data_dir)
    true_lit = F.lit(True)
    balance_keys = get_distinct_keys(history.bureau_balance, CREDIT_ID).withColumn(
        "has_balance", true_lit
    )
    credits = join_lookup(
        history.bureau.select(APPLICANT_ID, CREDIT_ID), balance_keys, CREDIT_ID
    )
    sources = [
        credits.groupBy(APPLICANT_ID).agg(
            true_lit.alias("has_bureau"), F.max("has_balance").alias("has_balance")
        ),
        get_distinct_keys(history.previous_application, APPLICANT_ID).withColumn(
            "has_previous", true_lit
        ),
        get_distinct_keys(history.installments_payments, APPLICANT_ID).withColumn(
            "has_installments", true_lit
        ),
    ]
    return (
        join_unique(
            read_table(spark, data_dir, "application_train").select(
                APPLICANT_ID, TARGET
            ),
            sources,
            APPLICANT_ID,
        )
        .groupBy(*[F.col(flag).isNotNull().alias(flag) for flag in _COVERAGE_FLAGS])
        .agg(
            F.count("*").alias("n_applicants"),
            F.count_if(F.col(TARGET) == 1).alias("n_defaults"),
        )
        .withColumn("default_rate", F.col("n_defaults") / F.col("n_applicants"))
    )


def feature_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate ROC-AUC. Below 0.5, higher values indicate lower default risk."""
    applications = ensure_parallelism(read_table(spark, data_dir, "application_train"))
    features = feature_table(
        applications, read_history(spark, data_dir), unique_ids=True
    )
    manifest = FeatureManifest.of_table(features)
    numeric_values, _ = manifest.values(features)
    stored = store(
        features.select(TARGET, numeric_values.alias("numbers")),
        new_temp_path(spark, "numeric-features"),
    )
    scores = (
        stored.select(TARGET, F.posexplode_outer("numbers").alias("index", "value"))
        .filter(has_score("value"))
        .select(
            (F.col("index") + 1).alias("position"),
            F.col(TARGET).alias("label"),
            round_half_away(F.col("value"), _RANKING_DECIMALS).alias("score"),
        )
    )
    return (
        manifest.as_table(spark)
        .filter(~F.col("is_categorical"))
        .join(compute_ranking_metrics(scores, ["position"]), "position", "left")
        .fillna(0, ["n_rows", "n_positive"])
        .select(
            "feature_name",
            F.col("n_rows").alias("n_present"),
            F.col("n_positive").alias("n_defaults"),
            "roc_auc",
        )
    )
