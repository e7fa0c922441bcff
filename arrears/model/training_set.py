"""A feature table that is materialized once and reused across model fits."""

import math
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.concurrency import run_jobs_concurrently
from arrears.features.manifest import FeatureManifest
from arrears.features.table import feature_table
from arrears.functions.columns import select_by_name
from arrears.model.trees import MAX_MODEL_BYTES
from arrears.operators.categories import (
    build_dictionary,
    known_categories,
    with_category_codes,
)
from arrears.operators.folds import FOLD, assign_folds
from arrears.schema import APPLICANT_ID, TARGET, HistoryTables
from arrears.sources.workspace import checkpoint

_MIN_ROWS_PER_TASK = 750
_MAX_ROWS_PER_TASK = 100_000
_DEFAULT_TASK_COUNT = 8


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed feature rows with their target, the feature manifest and all observed categories."""

    rows: DataFrame
    n_rows: int
    manifest: FeatureManifest
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def build(
        cls, applications: DataFrame, history: HistoryTables, *, folds: bool = True
    ) -> "TrainingSet":
        """Build and checkpoint the features of labelled applicants to avoid repeating the joins for each fit."""
        features = feature_table(applications, history, unique_ids=True)
        return cls.of_features(features, applications, folds=folds)

    @classmethod
    def of_features(
        cls, features: DataFrame, applications: DataFrame, *, folds: bool = True
    ) -> "TrainingSet":
        """Checkpoint ``features``, reading ids, targets and categories from the cheaper upstream ``applications``.

        Rows are partitioned and sorted by id only, so fits do not depend on input order or partitioning.
        """
        spark = features.sparkSession
        manifest = FeatureManifest.of_table(features)
        n_rows, dictionary = run_jobs_concurrently(
            spark,
            lambda: _validate_and_count_applicants(applications),
            lambda: checkpoint(build_dictionary(applications, manifest.categorical)),
        )
        categories = known_categories(dictionary, manifest.categorical, MAX_MODEL_BYTES)
        df = with_folds(features, applications) if folds else features
        encoded_df = with_category_codes(df, dictionary, manifest.categorical)
        partitioned_df = encoded_df.repartition(
            _choose_task_count(n_rows), F.xxhash64(APPLICANT_ID)
        ).sortWithinPartitions(APPLICANT_ID)
        return cls(checkpoint(partitioned_df), n_rows, manifest, categories)

    def code(self, feature: str) -> Column:
        """Return the index of each row's value in the feature's ``categories``, or null if the value is missing."""
        return F.col("category_codes")[list(self.categories).index(feature)]

    def without(self, features: Container[str]) -> "TrainingSet":
        """Return a copy with the same rows and folds that excludes ``features`` from training."""
        return replace(self, manifest=self.manifest.without(features))

    def held_out(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(F.col(FOLD) == fold)


def with_folds(features: DataFrame, applications: DataFrame) -> DataFrame:
    """Append each applicant's fold. Only ids and targets are ranked; the wide rows stay partitioned by id."""
    folds = assign_folds(applications, APPLICANT_ID, TARGET).drop(TARGET)
    return select_by_name(
        features.join(folds, APPLICANT_ID, "left"), [*features.columns, FOLD]
    )


def _validate_and_count_applicants(applications: DataFrame) -> int:
    """Validate ids and targets and return the applicant count.

    Duplicate ids are rejected because an applicant could end up in both the training and validation sets.
    """
    n_rows, n_ids, n_labelled = applications.agg(
        F.count("*"),
        F.count_distinct(APPLICANT_ID),
        F.count_if(F.col(TARGET).isin(0, 1)),
    ).collect()[0]
    if not 0 < n_rows == n_ids == n_labelled:
        raise ValueError(
            f"training needs rows with a unique {APPLICANT_ID} and a {TARGET} of 0 or 1, "
            f"but {n_rows} rows have {n_ids} ids and {n_labelled} such targets"
        )
    return n_rows


def _choose_task_count(n_rows: int) -> int:
    """Derive the task count from the row count rather than the cluster size, because MLlib samples per partition."""
    return max(
        min(_DEFAULT_TASK_COUNT, math.ceil(n_rows / _MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
