"""Exact ROC and precision-recall curves, and the metrics that summarise them.

``scores_df`` must have a binary ``label`` and a ``score``, as returned by ``filter_labelled_scores``.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.running import (
    BUCKET,
    estimate_quantile_bounds,
    with_range_bucket,
    with_running_totals,
)


def has_score(col_name: str = "score") -> Column:
    """Return a predicate that is true when the score is neither null nor NaN."""
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def filter_labelled_scores(df: DataFrame) -> DataFrame:
    """Return the rows that can be evaluated: those with a valid score and a 0/1 label."""
    return df.filter(F.col("label").isin(0, 1) & has_score())


def class_indicators() -> dict[str, Column]:
    """Return the row-level 0/1 indicator columns ``n_positive`` and ``n_negative``."""
    label = F.col("label").cast("bigint")
    return {"n_positive": label, "n_negative": 1 - label}


def class_counts() -> list[Column]:
    """Return the aggregates ``n_positive`` and ``n_negative``."""
    return [
        F.sum(indicator).alias(name) for name, indicator in class_indicators().items()
    ]


def compute_curve_points(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one curve point per group and distinct score from ``score``, ``n_positive`` and ``n_negative``.

    ``tp`` and ``fp`` are the class counts at or above the score; ``tp_overall`` and ``fp_overall`` are
    the group totals. Ties are aggregated before the first shuffle and each group is bucketed by score
    range, so neither large ties nor large groups cause skew. The input is scanned three times;
    materialise it first if it is expensive to compute.
    """
    counts_df = counts_df.select(
        *by, F.col("score").cast("double"), "n_positive", "n_negative"
    )
    bucketed_df = with_range_bucket(
        counts_df, "score", estimate_quantile_bounds(counts_df, "score")
    )
    reversed_buckets_df = bucketed_df.withColumn(BUCKET, -F.col(BUCKET))
    count_aggs = [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]
    return with_running_totals(
        reversed_buckets_df.groupBy(*by, BUCKET, "score").agg(*count_aggs),
        {"tp": F.col("n_positive"), "fp": F.col("n_negative")},
        order=[F.desc("score")],
        by=by,
        unmerged=reversed_buckets_df,
    )


def auc_aggregates() -> list[Column]:
    """Return the aggregates ``n_rows``, ``n_positive``, ``roc_auc`` and ``pr_auc`` over a group's curve points."""
    n_pos, n_neg, tp, fp = (
        F.col(name).cast("double") for name in ("n_positive", "n_negative", "tp", "fp")
    )
    n_pairs = F.sum(n_pos) * F.sum(n_neg)
    return [
        F.coalesce(F.max(F.col("tp") + F.col("fp")), F.lit(0)).alias("n_rows"),
        F.coalesce(F.max("tp"), F.lit(0)).alias("n_positive"),
        F.try_divide(F.sum(n_neg * (tp - n_pos / 2)), n_pairs).alias("roc_auc"),
        F.when(
            n_pairs > 0, F.try_divide(F.sum(n_pos * (tp / (tp + fp))), F.sum(n_pos))
        ).alias("pr_auc"),
    ]


def compute_ranking_metrics(
    scores_df: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute exact ``n_rows``, ``n_positive``, ``roc_auc`` and ``pr_auc`` (average precision) per group.

    Both metrics are null for a single-class group. ``extra_aggs`` are additional per-group aggregates
    over the output of ``compute_curve_points``.
    """
    return (
        compute_curve_points(scores_df.withColumns(class_indicators()), by)
        .groupBy(*by)
        .agg(*auc_aggregates(), *extra_aggs)
    )


def log_loss() -> Column:
    """Return the mean ``log_loss`` of probability scores, as an extra aggregate for ``compute_ranking_metrics``."""
    n_pos = F.col("n_positive")
    n_neg = F.col("n_negative")
    eps = F.lit(sys.float_info.epsilon)
    log_likelihood = n_pos * F.log(F.greatest("score", eps)) + n_neg * F.log(
        F.greatest(1 - F.col("score"), eps)
    )
    return (-F.sum(log_likelihood) / F.sum(n_pos + n_neg)).alias("log_loss")


def calibration_aggregates() -> list[Column]:
    """Return the aggregates ``mean_score``, ``default_rate`` and ``brier_score`` over a group's curve points."""
    n_pos = F.col("n_positive")
    n_neg = F.col("n_negative")
    score = F.col("score")
    numerators = {
        "mean_score": (n_pos + n_neg) * score,
        "default_rate": n_pos,
        "brier_score": n_pos * (1 - score) ** 2 + n_neg * score**2,
    }
    return [
        (F.sum(numerator) / F.sum(n_pos + n_neg)).alias(name)
        for name, numerator in numerators.items()
    ]


def compute_score_bands(scores_df: DataFrame, n_bands: int = 10) -> DataFrame:
    """Split rows into equal-frequency bands by descending score and compute metrics for each band.

    Tied scores all go to the band of the first tied row, so a large tie can leave later bands empty.
    ``lift`` is the band's default rate divided by the overall rate, and ``recall`` is cumulative through the band.
    ``separation`` is the band's maximum of recall minus false positive rate; its maximum across bands is the
    one-sided Kolmogorov-Smirnov statistic. Each metric is null if a class it requires is absent.
    """
    n_rows = F.col("n_positive") + F.col("n_negative")
    n_total = F.col("tp_overall") + F.col("fp_overall")
    band = (
        F.call_function("div", n_bands * (F.col("tp") + F.col("fp") - n_rows), n_total)
        + 1
    )
    recall = F.try_divide("tp", "tp_overall")
    grouped = compute_curve_points(scores_df.withColumns(class_indicators())).groupBy(
        band.alias("band")
    )
    return grouped.agg(
        F.min("score").alias("lowest_score"),
        F.max("score").alias("highest_score"),
        F.sum(n_rows).alias("n_rows"),
        F.sum("n_positive").alias("n_positive"),
        *calibration_aggregates(),
        F.try_divide(
            F.sum("n_positive") / F.sum(n_rows), F.max(F.col("tp_overall") / n_total)
        ).alias("lift"),
        F.max(recall).alias("recall"),
        F.max(recall - F.try_divide("fp", "fp_overall")).alias("separation"),
    )


def compute_pooled_metrics(scores_df: DataFrame) -> dict[str, Column]:
    """Compute ``roc_auc`` and ``pr_auc`` over all scores, as literal columns to add to another DataFrame."""
    metrics_row = compute_ranking_metrics(scores_df).collect()[0]
    return {
        metric: F.lit(metrics_row[metric]).cast("double")
        for metric in ("roc_auc", "pr_auc")
    }


def summarize_folds(fold_metrics_df: DataFrame, *detail_cols: str) -> DataFrame:
    """Return one row with the mean and population standard deviation of both AUCs over folds where they are defined.

    ``fold_results`` lists those folds in order, with both metrics and ``detail_cols``.
    """
    return fold_metrics_df.filter(F.col("roc_auc").isNotNull()).agg(
        F.count("*").cast("int").alias("cv_folds"),
        F.avg("roc_auc").alias("cv_roc_auc_mean"),
        F.stddev_pop("roc_auc").alias("cv_roc_auc_std"),
        F.avg("pr_auc").alias("cv_pr_auc_mean"),
        F.stddev_pop("pr_auc").alias("cv_pr_auc_std"),
        F.sort_array(
            F.collect_list(F.struct("fold", "roc_auc", "pr_auc", *detail_cols))
        ).alias("fold_results"),
    )
