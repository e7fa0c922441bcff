"""Incremental updates to profiles and the feature table as new batches of history arrive.

Each batch is reduced to mergeable partial aggregates and appended to a batch log. Only bureau credits
stay unaggregated, because later balance records reference them. Profiles are then rebuilt from the
logs for the affected applicants only, so the raw data of earlier batches is never needed again.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.concurrency import map_concurrently, run_jobs_concurrently
from arrears.features.application import APPLICATION_FEATURES
from arrears.features.history import (
    BALANCE,
    BUREAU,
    CONTRACT_STATUS,
    CREDIT_STATUS,
    INSTALLMENTS,
    PREVIOUS,
    Statuses,
    get_profile_columns,
    with_credit_ratio,
    with_payment_behaviour,
)
from arrears.features.table import with_separate_profiles
from arrears.functions.columns import nan_to_null, select_by_name
from arrears.operators.joins import join_lookup
from arrears.operators.rollup import Rollup
from arrears.schema import APPLICANT_ID, CREDIT_ID, HistoryTables
from arrears.sources.batches import BATCH, BatchLog, UpsertTable
from arrears.sources.files import try_read_json, write_document

FIRST_BATCH_ID = 0

# The bureau table columns needed to build the bureau profile.
CREDIT_COLUMNS = tuple(
    name for name in BUREAU.inputs if name not in BALANCE.measure_names
)


class IncrementalRollup:
    """The partial aggregates of one rollup, maintained across batches."""

    def __init__(self, spark: SparkSession, path: str, rollup: Rollup) -> None:
        self._rollup = rollup
        self._subtotals = BatchLog(spark, path, rollup.merge, key=rollup.key)
        self._statuses = _open_status_log(spark, path)

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's partial aggregates and return the affected keys."""
        partial_aggregates = self._subtotals.write(batch_id, self._rollup.subtotals(df))
        if self._rollup.pivot:
            self._statuses.write(batch_id, self._rollup.seen(partial_aggregates))
        return partial_aggregates.select(self._rollup.key).distinct()

    def profile(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current aggregates for ``keys`` (default: all), with a count for every status seen so far."""
        statuses = (
            self._rollup.pivot.discover(self._statuses.read())
            if self._rollup.pivot
            else ()
        )
        return self._rollup.finish(self._subtotals.lookup(keys), statuses)


class IncrementalBureauRollup:
    """Bureau credits and partial aggregates of their monthly balances, which may arrive in either order.

    Credits are keyed by applicant ID, while the credit-to-applicant mapping and balances are keyed by
    credit ID, so a batch reads only the data it affects.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._credits = BatchLog(spark, f"{path}/credits", key=APPLICANT_ID)
        self._holders = BatchLog(
            spark, f"{path}/holders", DataFrame.distinct, key=CREDIT_ID
        )
        self._reports = IncrementalRollup(spark, f"{path}/reports", BALANCE)
        self._statuses = _open_status_log(spark, path)

    def add(
        self, batch_id: int, bureau: DataFrame, bureau_balance: DataFrame
    ) -> DataFrame:
        """Write a batch and return the IDs of applicants with new credits or balance records."""
        valid_credits = nan_to_null(bureau.select(*CREDIT_COLUMNS)).filter(
            F.col(APPLICANT_ID).isNotNull()
        )
        new_credit_holders, updated_credit_ids, *_ = run_jobs_concurrently(
            self._spark,
            lambda: self._holders.write(
                batch_id, valid_credits.select(CREDIT_ID, APPLICANT_ID)
            ),
            lambda: self._reports.add(batch_id, nan_to_null(bureau_balance)),
            lambda: self._credits.write(batch_id, valid_credits),
            lambda: self._statuses.write(batch_id, BUREAU.seen(valid_credits)),
        )
        return (
            new_credit_holders.unionByName(self._holders.lookup(updated_credit_ids))
            .select(APPLICANT_ID)
            .distinct()
        )

    def credits(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the credits of the applicants in ``keys`` (default: all), with their current balance aggregates."""
        credits = self._credits.lookup(keys)
        balance_stats = self._reports.profile(
            None if keys is None else credits.select(CREDIT_ID).distinct()
        )
        return join_lookup(credits, balance_stats, CREDIT_ID)

    def statuses(self) -> DataFrame:
        """Return the distinct statuses seen so far."""
        return self._statuses.read().distinct()

    def profile(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current bureau profile for ``keys`` (default: all), with a count for every status seen so far."""
        return BUREAU.apply(self.credits(keys), CREDIT_STATUS.discover(self.statuses()))


class FeatureStore:
    """A persisted feature table, keyed by unique applicant ID and updated incrementally with new history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._started = f"{folder}/started_delivery.json"
        self._features = UpsertTable(spark, f"{folder}/features", [APPLICANT_ID])
        self._bureau = IncrementalBureauRollup(spark, f"{folder}/bureau")
        self._previous = IncrementalRollup(spark, f"{folder}/previous", PREVIOUS)
        self._installments = IncrementalRollup(
            spark, f"{folder}/installments", INSTALLMENTS
        )

    def create(self, applications: DataFrame, history: HistoryTables) -> None:
        """Write the initial feature table as batch ``FIRST_BATCH_ID``."""
        if self._features.last() is not None:
            raise FileExistsError(
                "the folder already holds a feature table; refresh it or choose another"
            )
        self._record(FIRST_BATCH_ID, history)
        self._features.write(
            FIRST_BATCH_ID, with_separate_profiles(applications, self._profiles(None))
        )

    def refresh(self, batch_id: int, batch: HistoryTables) -> None:
        """Merge a batch of history and upsert the features of the affected applicants.

        Batch IDs must be increasing. Replaying a committed batch is a no-op;
        an interrupted batch must be rerun before any later one.
        """
        if self._features.has(batch_id):
            return
        features_df = self._features.read()
        self._begin(batch_id)
        affected_ids = self._record(batch_id, batch)
        applications = select_by_name(
            features_df, _get_application_columns(features_df)
        ).join(affected_ids, APPLICANT_ID, "semi")
        self._features.write(
            batch_id, with_separate_profiles(applications, self._profiles(affected_ids))
        )

    def read(self) -> DataFrame:
        """Return the current feature table; ``last_delivery`` is the last batch that updated each applicant."""
        features_df = CONTRACT_STATUS.fill_later_statuses(
            CREDIT_STATUS.fill_later_statuses(self._features.read())
        )
        reordered_df = select_by_name(
            features_df,
            [
                *_get_application_columns(features_df),
                *_get_engineered_columns(features_df),
                BATCH,
            ],
        )
        return reordered_df.withColumnRenamed(BATCH, "last_delivery")

    def _begin(self, batch_id: int) -> None:
        """Validate the batch order and mark the batch as started, since the logs may hold partial writes from here on."""
        last_committed_id = self._features.last()
        if batch_id < last_committed_id:
            raise ValueError(
                f"delivery {batch_id} is older than delivery {last_committed_id}"
            )
        last_started_id = (try_read_json(self._spark, self._started) or {}).get(
            "number", last_committed_id
        )
        if last_started_id not in (last_committed_id, batch_id):
            raise ValueError(
                f"delivery {last_started_id} was interrupted; run it again before delivery {batch_id}"
            )
        write_document(self._spark, self._started, {"number": batch_id})

    def _record(self, batch_id: int, history: HistoryTables) -> DataFrame:
        affected_id_dfs = run_jobs_concurrently(
            self._spark,
            lambda: self._bureau.add(batch_id, history.bureau, history.bureau_balance),
            lambda: self._previous.add(
                batch_id, with_credit_ratio(history.previous_application)
            ),
            lambda: self._installments.add(
                batch_id, with_payment_behaviour(history.installments_payments)
            ),
        )
        return reduce(DataFrame.union, affected_id_dfs).distinct()

    def _profiles(self, keys: DataFrame | None) -> Sequence[DataFrame]:
        rollups = (self._bureau, self._previous, self._installments)
        return map_concurrently(
            self._spark, lambda rollup: rollup.profile(keys), rollups
        )


def _open_status_log(spark: SparkSession, rollup_path: str) -> BatchLog:
    return BatchLog(spark, f"{rollup_path}/statuses", DataFrame.distinct)


def _get_engineered_columns(features_df: DataFrame) -> list[str]:
    statuses = Statuses(
        CREDIT_STATUS.counted_in(features_df), CONTRACT_STATUS.counted_in(features_df)
    )
    return [*get_profile_columns(statuses).values(), *APPLICATION_FEATURES]


def _get_application_columns(features_df: DataFrame) -> list[str]:
    added_columns = {*_get_engineered_columns(features_df), BATCH}
    return [name for name in features_df.columns if name not in added_columns]
