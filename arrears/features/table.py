"""The feature table: applications, their three history profiles and the derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.features.application import (
    APPLICATION_FEATURES,
    APPLICATION_INPUTS,
    with_application_features,
)
from arrears.features.history import (
    BUREAU,
    INSTALLMENTS,
    MAIN_STATUSES,
    PREVIOUS,
    Statuses,
    prefilter_history,
    build_profiles,
    get_profile_columns,
)
from arrears.functions.columns import nan_to_null, select_by_name
from arrears.operators.joins import join_lookup, join_unique
from arrears.schema import APPLICANT_ID, TARGET, HistoryTables


def feature_table(
    applications: DataFrame,
    history: HistoryTables,
    statuses: Statuses | None = None,
    *,
    unique_ids: bool = False
) -> DataFrame:
    """Build one row per application: its input columns, history profiles, then derived columns.

    All columns of a profile are null for an applicant with no rows in that history table. Pass ``statuses``
    to fix the set of count columns; otherwise they are discovered from the full history.

    By default, the applications are treated as a batch: the history is prefiltered to their IDs, and the join
    handles skew from duplicate or null IDs. Set ``unique_ids`` to skip both steps when the IDs are known to be
    unique, as in a training set.
    """
    if statuses is None:
        statuses = Statuses.discover(history.bureau, history.previous_application)
    if unique_ids:
        return with_separate_profiles(applications, build_profiles(history, statuses))
    profiles = build_profiles(prefilter_history(history, applications), statuses)
    return with_combined_profiles(
        applications,
        join_unique(
            applications.select(APPLICANT_ID).distinct(), profiles, APPLICANT_ID
        ),
    )


def with_separate_profiles(
    applications: DataFrame, profiles: Sequence[DataFrame]
) -> DataFrame:
    """Build the feature table by joining each profile to applications with unique IDs."""
    # Clean and derive before joining. Fused into the last join, these steps make its generated code too large to JIT-compile.
    enriched_df = with_application_features(applications)
    joined_df = join_unique(enriched_df, map(nan_to_null, profiles), APPLICANT_ID)
    # Restore the column order, since the join moves the join key to the front.
    input_columns = applications.columns
    profile_columns = joined_df.columns[len(enriched_df.columns) :]
    return select_by_name(
        joined_df,
        input_columns + profile_columns + enriched_df.columns[len(input_columns) :],
    )


def build_combined_profiles(history: HistoryTables, statuses: Statuses) -> DataFrame:
    """Build one row per applicant in any history table, to store as a lookup table for ``with_combined_profiles``."""
    first_profile, *other_profiles = build_profiles(history, statuses)
    return join_unique(first_profile, other_profiles, APPLICANT_ID, "full")


def with_combined_profiles(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the feature table from one combined profile per applicant; IDs in ``applications`` need not be unique."""
    return with_application_features(join_lookup(applications, profiles, APPLICANT_ID))


def build_feature_overview(features_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project a labelled feature table to a fixed schema, dropping pass-through application columns."""
    return features_df.select(
        APPLICANT_ID,
        TARGET,
        *APPLICATION_INPUTS,
        *get_engineered_columns(features_df),
        *extra_columns
    )


def build_main_status_overview(features_df: DataFrame) -> DataFrame:
    """Build the overview of an unlabelled table, aliasing ``MAIN_STATUSES`` counts to names like ``buro_active_count``."""
    profile_columns = get_profile_columns(MAIN_STATUSES).values()
    aliased_columns = [
        F.col(name).alias(name.replace("_status_", "_").lower(), metadata={})
        for name in profile_columns
    ]
    return features_df.select(
        APPLICANT_ID, *APPLICATION_INPUTS, *aliased_columns, *APPLICATION_FEATURES
    )


def get_engineered_columns(features_df: DataFrame) -> list[Column | str]:
    """Return the columns added by ``feature_table``, with the status counts collected into two arrays."""
    return [
        *BUREAU.listed(features_df),
        *PREVIOUS.listed(features_df),
        *INSTALLMENTS.listed(features_df),
        *APPLICATION_FEATURES,
    ]
