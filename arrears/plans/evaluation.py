"""Jobs that evaluate the held-out scores in the ``backtest_scores`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.concurrency import run_jobs_concurrently
from arrears.functions.columns import nan_to_null
from arrears.functions.decisions import (
    PROBABILITY,
    SERVICE_THRESHOLDS,
    confusion_counts,
    precision,
    recall,
)
from arrears.model.bundle import (
    THRESHOLD_CONFIG,
    THRESHOLD_SCHEMA,
    write_metrics_document,
    write_threshold_config,
)
from arrears.operators import thresholds
from arrears.operators.calibration import fit_calibration, with_calibrated_probability
from arrears.operators.comparison import compare_roc_auc, compute_swap_sets
from arrears.operators.ranking import (
    calibration_aggregates,
    class_indicators,
    compute_curve_points,
    summarize_folds,
    has_score,
    filter_labelled_scores,
    compute_ranking_metrics,
    compute_score_bands,
)
from arrears.operators.ranking_estimate import estimate_ranking_metrics
from arrears.sources.files import read_json_as_table
from arrears.sources.tables import read_table, store
from arrears.sources.workspace import new_temp_path

__all__ = [
    "approx_ranking_metrics",
    "approx_recall_threshold",
    "approx_score_quantiles",
    "baseline_comparison",
    "baseline_significance",
    "baseline_swap_sets",
    "calibrate_probabilities",
    "cv_summary",
    "decision_flags",
    "fold_metrics",
    "gains_table",
    "metrics_report",
    "monthly_performance",
    "operating_point_report",
    "ranking_curve",
    "ranking_metrics",
    "recall_floor_candidates",
    "segment_metrics",
    "select_thresholds",
    "threshold_stability",
    "threshold_sweep",
]

RECALL_PERCENTS = (50, 60, 70, 80, 90)
SCORE_PERCENTS = (5, 25, 50, 75, 95, 99)

# The quantile sketch's rank error is at most a month's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision over all labelled scores."""
    return compute_ranking_metrics(_read_labelled_scores(spark, data_dir))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision per validation fold."""
    return _compute_fold_metrics(_read_labelled_scores(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of ROC-AUC and average precision across folds."""
    return summarize_folds(fold_metrics(spark, data_dir)).drop("fold_results")


def metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metrics document, with fold results, pooled metrics and both thresholds, and read it back."""
    scores_df = _read_labelled_scores(spark, data_dir)
    fold_summary, pooled_metrics, selected_thresholds = run_jobs_concurrently(
        spark,
        lambda: summarize_folds(_compute_fold_metrics(scores_df)),
        lambda: compute_ranking_metrics(scores_df),
        lambda: thresholds.choose_thresholds(scores_df),
    )
    return write_metrics_document(
        output_dir or new_temp_path(spark, "metrics"),
        fold_summary,
        pooled_metrics,
        selected_thresholds,
    )


def ranking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct score."""
    return compute_curve_points(
        _read_labelled_scores(spark, data_dir).withColumns(class_indicators())
    ).select(
        "score",
        "n_positive",
        "n_negative",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide("tp", "tp_overall").alias("recall"),
        F.try_divide("fp", "fp_overall").alias("false_positive_rate"),
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per sales channel, with precision and recall at the high-recall threshold."""
    counts = confusion_counts(
        F.col("score") >= SERVICE_THRESHOLDS.threshold_high_recall
    )
    rate_aggs = [precision(counts).alias("precision"), recall(counts).alias("recall")]
    return compute_ranking_metrics(
        _read_labelled_scores(spark, data_dir), ["channel"], rate_aggs
    )


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics per scoring month to monitor model degradation."""
    scores_df = _read_labelled_scores(spark, data_dir).dropna(subset="scored_at")
    with_month_df = scores_df.withColumn(
        "month_start", F.trunc(F.to_date("scored_at"), "month")
    )
    return compute_ranking_metrics(
        with_month_df, ["month_start"], calibration_aggregates()
    )


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default counts and rates per score decile of the labelled loans, numbered from highest risk."""
    return compute_score_bands(_read_labelled_scores(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline ROC-AUC and average precision on loans scored by both, per fold and pooled."""
    paired_df = _add_pooled_rows(_read_paired_scores(spark, data_dir))
    scores_df = paired_df.select(
        "fold",
        "label",
        F.posexplode(F.array("score", "baseline_score")).alias("source", "score"),
    )
    metric_aggs = []
    for metric in ("roc_auc", "pr_auc"):
        model_auc, baseline_auc = (
            F.max(F.when(F.col("source") == source, F.col(metric))) for source in (0, 1)
        )
        gain = model_auc - baseline_auc
        metric_aggs += [
            model_auc.alias(metric),
            baseline_auc.alias(f"baseline_{metric}"),
            gain.alias(f"{metric}_gain"),
        ]
    return (
        compute_ranking_metrics(scores_df, ["fold", "source"])
        .groupBy(_scope_column())
        .agg(F.max("n_rows").alias("n_rows"), *metric_aggs)
    )


def baseline_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence interval of the ROC-AUC gain over the baseline, per fold and pooled."""
    return compare_roc_auc(
        _add_pooled_rows(_read_paired_scores(spark, data_dir)).withColumn(
            "scope", _scope_column()
        ),
        "scope",
    )


def baseline_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decisions that differ between model and baseline at the service thresholds, with loan outcomes."""
    return compute_swap_sets(
        _read_paired_scores(spark, data_dir), SERVICE_THRESHOLDS.by_name()
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.005, per fold and pooled, without sorting."""
    estimates_df = estimate_ranking_metrics(
        _add_pooled_rows(_read_labelled_scores(spark, data_dir)), ["fold"]
    )
    return estimates_df.select(_scope_column(), "*").drop("fold")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each candidate threshold."""
    return thresholds.sweep_report(
        thresholds.step_histogram(_read_labelled_scores(spark, data_dir))
    )


def recall_floor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate thresholds that meet the recall target, ranked by precision."""
    return thresholds.recall_candidates(_read_labelled_scores(spark, data_dir))


def select_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select both operating thresholds, write them to the threshold config, and read it back."""
    output_dir = output_dir or new_temp_path(spark, "thresholds")
    write_threshold_config(
        spark,
        output_dir,
        thresholds.choose_thresholds(_read_labelled_scores(spark, data_dir)),
    )
    return read_json_as_table(
        spark, f"{output_dir}/{THRESHOLD_CONFIG}", THRESHOLD_SCHEMA
    )


def operating_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at the two selected thresholds and at the conventional 0.50."""
    return thresholds.operating_points(_read_labelled_scores(spark, data_dir))


def threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each held-out fold using thresholds selected on the other folds."""
    return thresholds.leave_one_out(
        _read_labelled_scores(spark, data_dir).filter(F.col("fold").isNotNull()), "fold"
    )


def approx_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold for each recall target from 50% to 90%, with the metrics at that threshold."""
    return thresholds.thresholds_for_recall(
        _read_labelled_scores(spark, data_dir), RECALL_PERCENTS
    )


def decision_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both of the scoring service's decision flags for every loan; flags are null if the score is missing."""
    scores_df = read_table(spark, data_dir, "backtest_scores").select(
        "loan_id", F.col("score").alias(PROBABILITY)
    )
    return nan_to_null(scores_df).withColumns(
        SERVICE_THRESHOLDS.flags(F.col(PROBABILITY))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of all scores to monitor distribution drift."""
    scores_df = read_table(spark, data_dir, "backtest_scores").filter(
        F.col("scored_at").isNotNull() & has_score()
    )
    quantiles = F.percentile_approx(
        "score", [percent / 100 for percent in SCORE_PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        scores_df.groupBy(F.trunc(F.to_date("scored_at"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.map_from_arrays(F.lit(list(SCORE_PERCENTS)), quantiles).alias(
                "quantiles"
            ),
        )
        .select("*", F.explode_outer("quantiles").alias("percent", "score"))
        .select("month_start", "percent", "n_rows", "score")
    )


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``calibration`` mapping from score to observed default rate, and each loan's calibrated probability."""
    output_dir = output_dir or new_temp_path(spark, "calibration")
    scores_df = read_table(spark, data_dir, "backtest_scores")
    calibrated_df = with_calibrated_probability(
        scores_df, store(fit_calibration(scores_df), f"{output_dir}/calibration")
    )
    return store(
        calibrated_df.select("loan_id", "calibrated_probability"),
        f"{output_dir}/calibrated",
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, data_dir, "backtest_scores"))


def _read_paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_scores(spark, data_dir).filter(has_score("baseline_score"))


def _compute_fold_metrics(scores_df: DataFrame) -> DataFrame:
    return compute_ranking_metrics(
        scores_df.filter(F.col("fold").isNotNull()), ["fold"]
    )


def _add_pooled_rows(scores_df: DataFrame) -> DataFrame:
    """Union the rows that have a fold with a copy of all rows under a null fold, which represents the pooled group."""
    return scores_df.filter(F.col("fold").isNotNull()).union(
        scores_df.withColumn("fold", F.lit(None))
    )


def _scope_column() -> Column:
    return F.coalesce(F.col("fold").cast("string"), F.lit("all")).alias("scope")
