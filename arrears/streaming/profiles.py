"""Incrementally update the three history profiles as new records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrears.features.history import (
    BUREAU,
    PREVIOUS,
    build_installment_profile,
    with_credit_ratio,
)
from arrears.features.incremental import CREDIT_COLUMNS, IncrementalBureauRollup
from arrears.operators.rollup import Rollup
from arrears.schema import APPLICANT_ID
from arrears.sources.batches import BATCH, UpsertTable
from arrears.streaming.feed import ParquetStreamSource, start, create_stateful_session


def start_installments_stream(
    spark: SparkSession,
    payments: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
    n_state_stores: int | None = None,
) -> StreamingQuery:
    """Upsert the repayment profile of each applicant with new payments.

    The state holds a few running aggregates per applicant, partitioned across ``n_state_stores`` stores.
    That number is fixed on the first run and defaults to the session's shuffle partition count.
    """
    updates_df = build_installment_profile(
        payments.read(create_stateful_session(spark, n_state_stores))
    )
    return _upsert_changes(
        updates_df, _profiles(spark, output_dir), output_dir, trigger
    )


def start_previous_applications_stream(
    spark: SparkSession,
    decisions: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
    n_state_stores: int | None = None,
) -> StreamingQuery:
    """Upsert the subtotals of each applicant with a new application decision.

    The state and the output table have one row per applicant and status, so a new status needs no schema change.
    """
    updates_df = PREVIOUS.subtotals(
        with_credit_ratio(
            decisions.read(create_stateful_session(spark, n_state_stores))
        )
    )
    return _upsert_changes(
        updates_df, _subtotals(spark, output_dir), output_dir, trigger
    )


def start_bureau_stream(
    spark: SparkSession,
    credits: ParquetStreamSource,
    reports: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert the bureau profile of each applicant with a new credit or a new report on an existing credit.

    Incoming reports are aggregated to one row per credit and stored in a ledger, so the matching credit
    can arrive arbitrarily late. A stream-stream join would have to keep every report in state indefinitely.
    """
    ledger = _get_bureau_ledger(spark, output_dir)
    profiles = _profiles(spark, output_dir)
    is_credit = F.col("is_credit")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_applicants = ledger.add(
            batch_id, batch_df.filter(is_credit), batch_df.filter(~is_credit)
        )
        profiles.write(
            batch_id,
            BUREAU.finish_sparse(BUREAU.subtotals(ledger.credits(affected_applicants))),
        )

    events_df = (
        credits.read(spark)
        .select(*CREDIT_COLUMNS, F.lit(True).alias("is_credit"))
        .unionByName(
            reports.read(spark).withColumn("is_credit", F.lit(False)),
            allowMissingColumns=True,
        )
    )
    return start(events_df.writeStream.foreachBatch(upsert_batch), output_dir, trigger)


def read_profiles(spark: SparkSession, output_dir: str, rollup: Rollup) -> DataFrame:
    """Read the current profiles for ``rollup``, with a list entry for every status seen so far."""
    if rollup == PREVIOUS:
        subtotals = _subtotals(spark, output_dir).read()
        return rollup.pivot.completed(
            rollup.finish_sparse(subtotals), rollup.seen(subtotals)
        )
    profiles = _profiles(spark, output_dir).read().drop(BATCH)
    return (
        rollup.pivot.completed(
            profiles, _get_bureau_ledger(spark, output_dir).statuses()
        )
        if rollup == BUREAU
        else profiles
    )


def _upsert_changes(
    updates_df: DataFrame, table: UpsertTable, output_dir: str, trigger: str | None
) -> StreamingQuery:
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.write(batch_id, batch_df)
    )
    return start(writer, output_dir, trigger)


def _get_bureau_ledger(spark: SparkSession, output_dir: str) -> IncrementalBureauRollup:
    return IncrementalBureauRollup(spark, f"{output_dir}/ledger")


def _subtotals(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/subtotals", PREVIOUS.grain)


def _profiles(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/profiles", [APPLICANT_ID])
