"""Streaming jobs that score requests and applications."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrears.features.history import Statuses
from arrears.features.table import build_combined_profiles, with_combined_profiles
from arrears.functions.decisions import DECISION_COLUMNS
from arrears.operators.joins import filter_by_keys
from arrears.schema import APPLICANT_ID, HistoryTables
from arrears.serving.scorer import (
    RESPONSE_COLUMNS,
    RESPONSE_SCHEMA,
    RESPONSE_STATUS,
    Scorer,
)
from arrears.sources.tables import ensure_parallelism, store
from arrears.streaming.feed import ParquetStreamSource, start

# Names of the append-only output tables.
ANSWERS = "answers"
FEATURES = "features"
DECISIONS = "decisions"

_BATCH_FOLDER = "stream_batch"


def start_request_scoring_stream(
    spark: SparkSession,
    bundle_dir: str,
    requests: ParquetStreamSource,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each request's response to ``ANSWERS`` exactly once, partitioned by status (``scored`` or ``refused``)."""
    responses = Scorer.load(spark, bundle_dir).answer(requests.read(spark))
    writer = (
        responses.writeStream.format("parquet")
        .partitionBy(RESPONSE_STATUS)
        .option("path", f"{output_dir}/{ANSWERS}")
    )
    return start(writer, output_dir, trigger)


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses written by ``start_request_scoring_stream``."""
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .parquet(f"{output_dir}/{ANSWERS}")
        .select(*RESPONSE_COLUMNS)
    )


def write_profiles(
    history: HistoryTables, statuses: Statuses, output_dir: str
) -> DataFrame:
    """Precompute history profiles offline and write files sorted by applicant for application stream lookups."""
    return store(
        build_combined_profiles(history, statuses).sortWithinPartitions(APPLICANT_ID),
        f"{output_dir}/history_profiles",
    )


def start_application_features_stream(
    spark: SparkSession,
    applications: ParquetStreamSource,
    profiles: DataFrame,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each application to ``FEATURES``, with all its columns, its profiles and the derived columns."""
    return _start_application_stream(
        spark,
        applications,
        profiles,
        lambda features: features,
        FEATURES,
        output_dir,
        trigger,
    )


def start_application_decisions_stream(
    spark: SparkSession,
    applications: ParquetStreamSource,
    profiles: DataFrame,
    scorer: Scorer,
    output_dir: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each application's ID, probability and both predictions to ``DECISIONS``."""
    scorer.manifest.check_applications(applications.read(spark))

    def score_features(features: DataFrame) -> DataFrame:
        return scorer.with_decisions(features).select(APPLICANT_ID, *DECISION_COLUMNS)

    return _start_application_stream(
        spark, applications, profiles, score_features, DECISIONS, output_dir, trigger
    )


def read_application_output(
    spark: SparkSession, output_dir: str, table_name: str
) -> DataFrame:
    """Read all rows of ``FEATURES`` or ``DECISIONS``."""
    return spark.read.parquet(f"{output_dir}/{table_name}").drop(_BATCH_FOLDER)


def _start_application_stream(
    spark: SparkSession,
    applications: ParquetStreamSource,
    profiles: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table_name: str,
    output_dir: str,
    trigger: str | None,
) -> StreamingQuery:
    """Join each micro-batch with only its applicants' profiles, and write it to its own partition.

    A plain stream-static outer join would shuffle all profiles for every batch. Filtering by
    applicant ID reads only the matching Parquet pages, as long as the batch is small.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_profiles = filter_by_keys(
            profiles, batch_df.select(APPLICANT_ID).distinct(), APPLICANT_ID
        )
        store(
            transform(
                with_combined_profiles(ensure_parallelism(batch_df), batch_profiles)
            ),
            f"{output_dir}/{table_name}/{_BATCH_FOLDER}={batch_id}",
        )

    return start(
        applications.read(spark).writeStream.foreachBatch(write_batch),
        output_dir,
        trigger,
    )
