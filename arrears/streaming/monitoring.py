"""Streaming metrics for requests, decisions and threshold quality.

Rows are partially aggregated before the shuffle, and the state has one row per hour, day or threshold.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrears.features.manifest import FeatureManifest
from arrears.functions.decisions import SERVICE_THRESHOLDS, Thresholds
from arrears.operators.ranking import has_score, filter_labelled_scores
from arrears.operators.thresholds import step_histogram, sweep_report
from arrears.serving.requests import STATUS_CODES, is_accepted, judge_requests
from arrears.sources.batches import BATCH, UpsertTable
from arrears.streaming.feed import ParquetStreamSource, start, create_stateful_session

# Output table names and their upsert keys.
REQUEST_OUTCOMES = "request_outcomes"
DAILY_DECISIONS = "daily_decisions"
SWEEP = "sweep"
_UPSERT_KEYS = {
    REQUEST_OUTCOMES: ["request_date", "request_hour"],
    DAILY_DECISIONS: ["score_date"],
    SWEEP: ["step"],
}

_N_STATE_STORES = 2


def start_request_outcomes_stream(
    spark: SparkSession,
    requests: ParquetStreamSource,
    manifest: FeatureManifest,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert request counts by outcome and accepted record counts into ``REQUEST_OUTCOMES``, per hour received."""
    hourly_df = (
        judge_requests(_read(spark, requests), manifest)
        .groupBy(
            F.to_date("received_at").alias("request_date"),
            F.hour("received_at").alias("request_hour"),
        )
        .agg(
            F.count("*").alias("n_requests"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in STATUS_CODES
            ],
            F.sum(F.when(is_accepted(), F.col("n_records")).otherwise(0)).alias(
                "n_records_ok"
            ),
        )
    )
    return _upsert_changes(hourly_df, REQUEST_OUTCOMES, output_dir, trigger)


def start_daily_decisions_stream(
    spark: SparkSession,
    scores: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
    thresholds: Thresholds = SERVICE_THRESHOLDS,
) -> StreamingQuery:
    """Upsert each date's scored loan count, mean probability and flagged loan counts into ``DAILY_DECISIONS``."""
    score = F.col("score")
    daily_df = (
        _read(spark, scores)
        .filter(F.col("scored_at").isNotNull() & has_score())
        .groupBy(F.to_date("scored_at").alias("score_date"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg(score).alias("mean_probability"),
            F.count_if(score >= thresholds.threshold_f1).alias("n_flagged_f1"),
            F.count_if(score >= thresholds.threshold_high_recall).alias(
                "n_flagged_high_recall"
            ),
        )
    )
    return _upsert_changes(daily_df, DAILY_DECISIONS, output_dir, trigger)


def start_threshold_sweep_stream(
    spark: SparkSession,
    scores: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert precision, recall and F1 per candidate threshold into ``SWEEP``, over all labelled scores so far."""
    table = _get_upsert_table(spark, output_dir, SWEEP)
    histogram_writer = step_histogram(
        filter_labelled_scores(_read(spark, scores))
    ).writeStream.outputMode("complete")
    writer = histogram_writer.foreachBatch(
        lambda histogram_df, batch_id: table.write(batch_id, sweep_report(histogram_df))
    )
    return start(writer, output_dir, trigger)


def read_counts(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the current rows of ``REQUEST_OUTCOMES``, ``DAILY_DECISIONS`` or ``SWEEP``."""
    return _get_upsert_table(spark, output_dir, table_name).read().drop(BATCH)


def _read(spark: SparkSession, source: ParquetStreamSource) -> DataFrame:
    return source.read(create_stateful_session(spark, _N_STATE_STORES))


def _upsert_changes(
    counts_df: DataFrame, table_name: str, output_dir: str, trigger: str | None
) -> StreamingQuery:
    table = _get_upsert_table(counts_df.sparkSession, output_dir, table_name)
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.write(batch_id, batch_df)
    )
    return start(writer, output_dir, trigger)


def _get_upsert_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/{table_name}", _UPSERT_KEYS[table_name])
