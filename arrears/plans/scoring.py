"""Jobs that publish the final model and score with its saved bundle.

Scoring jobs load the bundle from ``bundle_dir``. If it is omitted, they first fit and publish the final model.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.concurrency import create_wide_row_session
from arrears.functions.decisions import (
    DECISION_COLUMNS,
    PROBABILITY,
    SERVICE_THRESHOLDS,
)
from arrears.model.boosting import PRODUCTION_RUN, Booster, BoostingSettings
from arrears.model.bundle import Bundle
from arrears.model.training_set import TrainingSet
from arrears.model.trees import TreeEnsemble
from arrears.plans.requests import read_requests
from arrears.plans.training import read_training_set
from arrears.schema import APPLICANT_ID, TARGET
from arrears.serving.requests import build_response_bodies
from arrears.serving.scorer import Scorer, score_requests
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "bundle_roundtrip",
    "final_model_scores",
    "request_responses",
    "score_new_applicants",
    "score_request_batch",
    "scoring_parity",
]

_PARITY_TOLERANCE = 1e-9


def publish_bundle(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    settings: BoostingSettings = PRODUCTION_RUN,
) -> str:
    """Fit the final model, save it with the service thresholds, and return the bundle directory."""
    bundle_dir = bundle_dir or new_temp_path(spark, "bundle")
    _publish(
        read_training_set(create_wide_row_session(spark), data_dir, folds=False),
        bundle_dir,
        settings,
    )
    return bundle_dir


def final_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = PRODUCTION_RUN,
) -> DataFrame:
    """Fit the final model on all labelled applicants, save its bundle, and return in-sample scores."""
    training_set = read_training_set(spark, data_dir, folds=False)
    model = _publish(
        training_set, output_dir or new_temp_path(spark, "bundle"), settings
    )
    probability = model.probability_in(training_set.rows).alias(PROBABILITY)
    return training_set.rows.select(
        APPLICANT_ID,
        TARGET,
        probability,
        F.lit(settings.final_rounds).alias("n_rounds"),
    )


def bundle_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = PRODUCTION_RUN,
) -> DataFrame:
    """Publish and reload a bundle, then return its decisions alongside the fitted model's probabilities."""
    output_dir = output_dir or new_temp_path(spark, "bundle")
    training_set = read_training_set(spark, data_dir, folds=False)
    fitted_model = _publish(training_set, output_dir, settings)
    loaded_bundle = Bundle.load(spark, output_dir)
    return (
        Scorer(spark, loaded_bundle)
        .with_decisions(training_set.rows)
        .select(
            APPLICANT_ID,
            fitted_model.probability_in(training_set.rows).alias("fitted_probability"),
            *DECISION_COLUMNS,
            F.lit(loaded_bundle.version).alias("model_version"),
            F.lit(len(loaded_bundle.model.manifest.features)).alias("n_features"),
            *[
                F.lit(value).alias(name)
                for name, value in asdict(loaded_bundle.thresholds).items()
            ],
        )
    )


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Process all scoring requests, writing scored records and rejected requests separately."""
    bundle_dir = bundle_dir or publish_bundle(spark, data_dir)
    return score_requests(
        bundle_dir,
        read_requests(spark, data_dir),
        output_dir or new_temp_path(spark, "answers"),
    )


def request_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Write the HTTP status code and JSON response body for each request."""
    output_dir = output_dir or new_temp_path(spark, "responses")
    scorer = Scorer.load(spark, bundle_dir or publish_bundle(spark, data_dir))
    return store(
        build_response_bodies(scorer.answer(read_requests(spark, data_dir))),
        f"{output_dir}/responses",
    )


def score_new_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score new applicants from the raw application and history tables and write their decisions."""
    scorer = Scorer.load(spark, bundle_dir or publish_bundle(spark, data_dir))
    return decide_new_applicants(spark, data_dir, scorer, output_dir)


def decide_new_applicants(
    spark: SparkSession, data_dir: str, scorer: Scorer, output_dir: str | None
) -> DataFrame:
    """Write the ``decisions`` table for the new applicants in ``data_dir``."""
    output_dir = output_dir or new_temp_path(spark, "decisions")
    applications = ensure_parallelism(read_table(spark, data_dir, "application_new"))
    decisions = scorer.with_decisions(
        scorer.features_of(applications, read_history(spark, data_dir))
    )
    return store(
        decisions.select(APPLICANT_ID, *DECISION_COLUMNS), f"{output_dir}/decisions"
    )


def scoring_parity(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Verify a deployment by checking that table and JSON request scores match for each new applicant."""
    bundle_dir = bundle_dir or publish_bundle(spark, data_dir)
    scorer = Scorer.load(spark, bundle_dir)
    wide_session = create_wide_row_session(spark)
    features = scorer.features_of(
        ensure_parallelism(read_table(wide_session, data_dir, "application_new")),
        read_history(wide_session, data_dir),
    )
    scored_payloads = scorer.with_decisions(features).select(
        F.monotonically_increasing_id().alias("request_id"),
        APPLICANT_ID,
        F.col(PROBABILITY).alias("table_probability"),
        scorer.manifest.payload(features).alias("payload"),
    )
    # Materialize the requests so their generated IDs are stable before they are used as the join key.
    requests_dir = new_temp_path(spark, "parity-requests")
    requests = spark.read.schema(store(scored_payloads, requests_dir).schema).parquet(
        requests_dir
    )
    responses = Scorer.load(spark, bundle_dir).answer(
        requests.select("request_id", "payload")
    )
    expected = F.col("table_probability")
    actual = F.col(PROBABILITY)
    within_tolerance = F.coalesce(
        F.abs(expected - actual) <= _PARITY_TOLERANCE * expected, F.lit(False)
    )
    return requests.join(
        responses.select("request_id", PROBABILITY), "request_id", "left"
    ).select(
        APPLICANT_ID,
        expected,
        actual.alias("request_probability"),
        within_tolerance.alias("agrees"),
    )


def _publish(
    training_set: TrainingSet, bundle_dir: str, settings: BoostingSettings
) -> TreeEnsemble:
    model = Booster(training_set, settings).fit_final()
    Bundle(model, SERVICE_THRESHOLDS, settings=asdict(settings)).save(
        training_set.rows.sparkSession, bundle_dir
    )
    return model
