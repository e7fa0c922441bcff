"""Jobs that profile, encode and split the training data before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.history import Statuses
from arrears.features.manifest import FeatureManifest
from arrears.features.table import feature_table
from arrears.functions.columns import column
from arrears.model.bundle import write_feature_config
from arrears.model.training_set import with_folds
from arrears.operators.categories import build_dictionary, with_category_codes
from arrears.operators.folds import FOLD, assign_folds, count_split_sizes
from arrears.schema import APPLICANT_ID, TARGET
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "category_dictionary",
    "encode_new_applicants",
    "feature_manifest",
    "fold_splits",
    "model_input",
    "stratified_folds",
    "training_set_size",
]


def build_training_manifest(spark: SparkSession, data_dir: str) -> FeatureManifest:
    """Build the feature manifest for a model trained on ``data_dir``, scanning only the two status columns."""
    bureau = read_table(spark, data_dir, "bureau")
    previous = read_table(spark, data_dir, "previous_application")
    applications = read_table(spark, data_dir, "application_train")
    return FeatureManifest.of_applications(
        applications, Statuses.discover(bureau, previous)
    )


def feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model's ordered feature list and return it with one row per feature."""
    manifest = build_training_manifest(spark, data_dir)
    write_feature_config(
        spark, output_dir or new_temp_path(spark, "manifest"), manifest
    )
    return manifest.as_table(spark)


def training_set_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the applicant, default and feature counts."""
    manifest = build_training_manifest(spark, data_dir)
    n_rows = F.count("*")
    n_defaults = F.count_if(F.col(TARGET) == 1)
    return read_table(spark, data_dir, "application_train").agg(
        n_rows.alias("n_rows"),
        n_defaults.alias("n_defaults"),
        F.try_divide(n_defaults, n_rows).alias("default_rate"),
        F.lit(len(manifest.numeric)).alias("n_numeric"),
        F.lit(len(manifest.categorical)).alias("n_categorical"),
        F.lit(len(manifest.features)).alias("n_features"),
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the code and frequency of each category in the labelled applications."""
    output_dir = output_dir or new_temp_path(spark, "categories")
    applications = read_table(spark, data_dir, "application_train")
    dictionary = build_dictionary(
        applications, FeatureManifest.of_table(applications).categorical
    )
    return store(dictionary, f"{output_dir}/categories")


def encode_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each new applicant's categories with the training dictionary and count the unseen ones."""
    train_applications = read_table(spark, data_dir, "application_train")
    categorical_cols = FeatureManifest.of_table(train_applications).categorical
    applications = read_table(spark, data_dir, "application_new")
    encoded = with_category_codes(
        applications,
        build_dictionary(train_applications, categorical_cols),
        categorical_cols,
    )
    codes = {
        name: F.get("category_codes", i) for i, name in enumerate(categorical_cols)
    }
    unseen_flags = [
        (column(name).isNotNull() & code.isNull()).cast("int")
        for name, code in codes.items()
    ]
    return encoded.select(
        APPLICANT_ID,
        *[code.alias(f"{name}_code") for name, code in codes.items()],
        sum(unseen_flags, F.lit(0)).alias("n_unseen"),
    )


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model-agnostic training rows: the target, plus numeric values and category codes in feature order."""
    applications = read_table(spark, data_dir, "application_train")
    features = feature_table(
        ensure_parallelism(applications), read_history(spark, data_dir), unique_ids=True
    )
    manifest = FeatureManifest.of_table(features)
    encoded = with_category_codes(
        features,
        build_dictionary(applications, manifest.categorical),
        manifest.categorical,
    )
    numeric_values, _ = manifest.values(encoded)
    without_nan = F.transform(numeric_values, lambda x: F.nanvl(x, F.lit(None)))
    return encoded.select(
        APPLICANT_ID, TARGET, without_nan.alias("numeric_values"), "category_codes"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to a fold, stratified by target."""
    return assign_folds(
        read_table(spark, data_dir, "application_train"), APPLICANT_ID, TARGET
    )


def fold_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table partitioned by fold and return each fold's training and validation set sizes.

    Each row is stored once. Read a split by filtering on the fold, which prunes the other partitions.
    """
    output_dir = output_dir or new_temp_path(spark, "fold-splits")
    applications = read_table(spark, data_dir, "application_train")
    features = feature_table(
        ensure_parallelism(applications), read_history(spark, data_dir), unique_ids=True
    )
    return count_split_sizes(
        store(with_folds(features, applications), f"{output_dir}/features", [FOLD]),
        TARGET,
    )
