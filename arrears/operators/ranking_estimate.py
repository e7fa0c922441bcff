"""Approximate ROC-AUC and average precision with guaranteed error bounds, without sorting the scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.ranking import (
    class_counts,
    class_indicators,
    auc_aggregates,
    compute_curve_points,
)
from arrears.sources.workspace import checkpoint

# Bins have equal width in log-odds, so resolution is highest near 0 and 1, where probabilities cluster.
_BINS_PER_LOG_ODDS = 256
_MAX_LOG_ODDS = 20.0

_MAX_BROADCAST_BINS = 100_000


def estimate_ranking_metrics(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Approximate ``compute_ranking_metrics`` within absolute tolerances, usually with one scan and a small shuffle.

    Scores are aggregated into fixed bins, and rows in the same bin are treated as ties. The bin counts
    also bound the error caused by the unknown order within each bin. If the total exceeds the tolerance,
    a second scan replaces the bins with the largest error bounds with their exact scores.
    """
    binned_df = scores_df.withColumn("bin", _log_odds_bin(F.col("score")))
    histogram_df = binned_df.groupBy(*by, "bin").agg(
        *class_counts(),
        F.min("score").alias("lowest"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    bins_df = checkpoint(
        _with_error_check(histogram_df, by, roc_tolerance, pr_tolerance)
    )
    coarse_df = bins_df.filter("too_coarse").select(
        F.struct(*by, "bin").alias("_coarse_bin")
    )
    n_coarse = coarse_df.count()
    if n_coarse == 0:
        return bins_df.groupBy(*by).agg(*auc_aggregates())

    if n_coarse <= _MAX_BROADCAST_BINS:
        coarse_df = F.broadcast(coarse_df)
    exact_df = binned_df.join(
        coarse_df, F.struct(*by, "bin") == F.col("_coarse_bin"), "semi"
    ).withColumns(class_indicators())
    approx_df = bins_df.filter(~F.col("too_coarse")).select(
        *by, F.col("lowest").alias("score"), "n_positive", "n_negative"
    )
    return (
        compute_curve_points(approx_df.union(exact_df.select(*approx_df.columns)), by)
        .groupBy(*by)
        .agg(*auc_aggregates())
    )


def _log_odds_bin(score: Column) -> Column:
    log_odds = (
        F.when(score <= 0, -_MAX_LOG_ODDS)
        .when(score >= 1, _MAX_LOG_ODDS)
        .otherwise(F.log(score / (1 - score)))
    )
    return F.floor(
        F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), log_odds))
        * _BINS_PER_LOG_ODDS
    )


def _with_error_check(
    bins_df: DataFrame, by: Sequence[str], roc_tolerance: float, pr_tolerance: float
) -> DataFrame:
    """Add ``tp``, ``fp`` and ``too_coarse``, which flags the bins that do not fit within the error budget.

    These windows process at most one row per bin, regardless of group size.
    """
    group_window = Window.partitionBy(*by)
    desc_window = group_window.orderBy(F.desc("bin"))
    n_pos, n_neg, tp, fp = (
        F.col(name).cast("double") for name in ("n_positive", "n_negative", "tp", "fp")
    )

    positive_fraction = F.try_divide(n_pos, F.sum(n_pos).over(group_window))
    roc_error_bound = (
        positive_fraction * F.try_divide(n_neg, F.sum(n_neg).over(group_window)) / 2
    )
    best_precision = F.try_divide(tp, tp + fp - n_neg)
    worst_precision = (tp - n_pos + 1) / (tp - n_pos + 1 + fp)
    pr_error_bound = positive_fraction * (best_precision - worst_precision)
    budget_fraction = F.when(
        F.col("mixed"),
        F.greatest(roc_error_bound / roc_tolerance, pr_error_bound / pr_tolerance),
    )
    return (
        bins_df.withColumns(
            {
                "tp": F.sum("n_positive").over(desc_window),
                "fp": F.sum("n_negative").over(desc_window),
            }
        )
        .withColumn("share_of_error", F.coalesce(budget_fraction, F.lit(0.0)))
        .withColumn(
            "too_coarse",
            F.sum("share_of_error").over(group_window.orderBy("share_of_error")) > 1,
        )
    )
