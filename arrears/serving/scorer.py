"""Score feature tables, raw applications and JSON requests with a loaded model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.table import feature_table
from arrears.functions.decisions import DECISION_COLUMNS, PROBABILITY
from arrears.model.bundle import Bundle
from arrears.schema import HistoryTables
from arrears.serving.requests import align_records, is_accepted
from arrears.sources.request_files import read_request_folder
from arrears.sources.tables import store

RESPONSE_COLUMNS = (
    "request_id",
    "record_no",
    "outcome",
    "missing_features",
    *DECISION_COLUMNS,
)
RESPONSE_SCHEMA = (
    "request_id bigint, record_no int, outcome string, missing_features array<string>,"
    " default_probability double, prediction_f1 int, prediction_high_recall int"
)

# Partition column for stored responses: status=scored or status=refused.
RESPONSE_STATUS = "status"


class Scorer:
    """Scores data with a bundle whose model is broadcast to the executors once. Scoring requires no shuffle."""

    def __init__(self, spark: SparkSession, bundle: Bundle) -> None:
        self.manifest = bundle.model.manifest
        self._thresholds = bundle.thresholds
        self._probability = bundle.model.probability(spark)

    @classmethod
    def load(cls, spark: SparkSession, bundle_dir: str) -> "Scorer":
        """Create a scorer from a saved model bundle."""
        return cls(spark, Bundle.load(spark, bundle_dir))

    def with_decisions(self, features: DataFrame) -> DataFrame:
        """Append the probability and both predictions to a feature table."""
        return self._decide(features, *self.manifest.values(features))

    def features_of(
        self,
        applications: DataFrame,
        history: HistoryTables,
        *,
        unique_ids: bool = False,
    ) -> DataFrame:
        """Build the feature table for raw applications, with exactly the status columns the model expects."""
        self.manifest.check_applications(applications)
        return feature_table(
            applications, history, self.manifest.statuses, unique_ids=unique_ids
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one scored row per record of each accepted request, and one unscored row per rejected request.

        Rejected rows retain their ``payload`` and ``bad_features`` for troubleshooting.
        """
        records_df = align_records(requests, self.manifest)
        status = (
            F.when(is_accepted(), "scored").otherwise("refused").alias(RESPONSE_STATUS)
        )
        scored_df = self._decide(
            records_df, F.col("numeric_values"), F.col("categorical_values")
        )
        return scored_df.select(*RESPONSE_COLUMNS, "bad_features", "payload", status)

    def _decide(self, df: DataFrame, numeric: Column, categorical: Column) -> DataFrame:
        scored_df = df.withColumn(PROBABILITY, self._probability(numeric, categorical))
        return scored_df.withColumns(self._thresholds.flags(F.col(PROBABILITY)))


def write_responses(scorer: Scorer, requests: DataFrame, output_dir: str) -> DataFrame:
    """Score requests and write scored records and rejected requests to separate partitions in a single pass."""
    return store(
        scorer.answer(requests), f"{output_dir}/answers", [RESPONSE_STATUS]
    ).select(*RESPONSE_COLUMNS)


def score_requests(bundle_dir: str, requests: DataFrame, output_dir: str) -> DataFrame:
    """Run ``write_responses`` with the bundle saved in ``bundle_dir``."""
    return write_responses(
        Scorer.load(requests.sparkSession, bundle_dir), requests, output_dir
    )


def score_request_files(
    spark: SparkSession, scorer: Scorer, request_dir: str, output_dir: str
) -> DataFrame:
    """Run ``write_responses`` on a directory of ``.json`` and ``.jsonl`` files.

    Each response includes its source file name and line number.
    """
    responses = write_responses(
        scorer, read_request_folder(spark, request_dir), output_dir
    )
    return responses.select("request_id.*", *RESPONSE_COLUMNS[1:])
