"""Jobs that use an externally trained model stored in the ``deployed_trees`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arithmetic import round_half_away
from arrears.functions.decisions import PROBABILITY, SERVICE_THRESHOLDS
from arrears.model.bundle import Bundle
from arrears.model.explanations import compute_node_weights, with_explanations
from arrears.model.trees import TreeEnsemble
from arrears.operators.parity import compute_decision_parity
from arrears.operators.ranking import compute_pooled_metrics
from arrears.operators.thresholds import quality_at
from arrears.plans.requests import read_requests
from arrears.plans.scoring import decide_new_applicants
from arrears.schema import APPLICANT_ID, TARGET
from arrears.serving.scorer import Scorer, write_responses
from arrears.sources.tables import read_history, read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "decisions_by_age",
    "deployed_model_applicants",
    "deployed_model_backtest",
    "deployed_model_requests",
    "explain_decisions",
]

# Round probabilities to this many decimals before ranking, so ties do not depend on leaf summation order.
_RANKING_DECIMALS = 10

_YOUNGEST_BAND, _OLDEST_BAND = 20, 60


def load_deployed_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the tree ensemble from the ``deployed_trees`` table."""
    return TreeEnsemble.from_table(read_table(spark, data_dir, "deployed_trees"))


def load_deployed_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build a scorer from the deployed model and the service thresholds."""
    return Scorer(
        spark, Bundle(load_deployed_model(spark, data_dir), SERVICE_THRESHOLDS)
    )


def deployed_model_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a response for every scoring request; only the features used by the model are required."""
    output_dir = output_dir or new_temp_path(spark, "answers")
    return write_responses(
        load_deployed_scorer(spark, data_dir),
        read_requests(spark, data_dir),
        output_dir,
    )


def deployed_model_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every new applicant from the raw application and history tables, and write the decisions."""
    return decide_new_applicants(
        spark, data_dir, load_deployed_scorer(spark, data_dir), output_dir
    )


def deployed_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at each service threshold, plus ranking metrics, on the labelled applicants."""
    scores_df = store(
        _score_applicants(spark, data_dir).select("label", "score"),
        new_temp_path(spark, "backtest-scores"),
    )
    auc_cols = compute_pooled_metrics(
        scores_df.withColumn(
            "score", round_half_away(F.col("score"), _RANKING_DECIMALS)
        )
    )
    return quality_at(
        scores_df, SERVICE_THRESHOLDS.by_name(), "operating_point"
    ).withColumns(auc_cols)


def decisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and error rates of the labelled applicants per ``age_band``, for a fair-lending review.

    Bands are decades, from 20 (everyone under 30) to 60 (60 and over). The band is null if age is null or not positive.
    """
    age = F.col("age_years")
    decade = F.least(
        F.greatest(10 * F.floor(age / 10), F.lit(_YOUNGEST_BAND)), F.lit(_OLDEST_BAND)
    )
    scores_df = _score_applicants(spark, data_dir).withColumn(
        "age_band", F.when(age > 0, decade)
    )
    return compute_decision_parity(scores_df, "age_band", SERVICE_THRESHOLDS.by_name())


def explain_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_path: str | None = None,
) -> DataFrame:
    """Write every new applicant's probability, with each feature's Shapley contribution to the log-odds.

    Node weights are computed from the labelled applicants and written to ``node_weights``. Pass the
    ``weights_path`` of a previous run to reuse its weights and skip reading the labelled applicants.
    """
    output_dir = output_dir or new_temp_path(spark, "explanations")
    model = load_deployed_model(spark, data_dir)
    scorer = Scorer(spark, Bundle(model, SERVICE_THRESHOLDS))
    history = read_history(spark, data_dir)
    if weights_path is None:
        labelled_df = scorer.features_of(
            read_table(spark, data_dir, "application_train"), history, unique_ids=True
        )
        store(
            compute_node_weights(model, labelled_df),
            weights_path := f"{output_dir}/node_weights",
        )
    features_df = scorer.features_of(
        read_table(spark, data_dir, "application_new"), history
    )
    features_df = ensure_parallelism(
        store(features_df, new_temp_path(spark, "new-features"))
    )
    explained_df = with_explanations(
        scorer.with_decisions(features_df), model, spark.read.parquet(weights_path)
    )
    return store(
        explained_df.select(APPLICANT_ID, PROBABILITY, "base_value", "contributions"),
        f"{output_dir}/explanations",
    )


def _score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer = load_deployed_scorer(spark, data_dir)
    applications_df = ensure_parallelism(
        read_table(spark, data_dir, "application_train")
    )
    scored_df = scorer.with_decisions(
        scorer.features_of(
            applications_df, read_history(spark, data_dir), unique_ids=True
        )
    )
    return scored_df.select(
        F.col(TARGET).alias("label"), F.col(PROBABILITY).alias("score"), "age_years"
    )
