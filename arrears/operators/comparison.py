"""Comparison of a candidate model with the baseline it would replace, on loans scored by both.

``loans`` must have a 0/1 ``label``, a ``score`` and a ``baseline_score``, none of them null or NaN.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal
from arrears.operators.joins import join_lookup
from arrears.operators.ranking import class_indicators, compute_curve_points

# Half the width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.959964


def compare_roc_auc(loans: DataFrame, group_col: str) -> DataFrame:
    """Return both models' ROC-AUC per group, and the ``gain`` with its standard error and 95% confidence interval.

    Following DeLong et al. (1988), a loan's placement value is the fraction of the other class it is correctly
    ranked against, with ties counting half. ROC-AUC is the mean placement of either class, and its variance is
    derived from the placement variances. Placements are computed from the ROC curves to avoid a pairwise join.
    Standard errors are null unless each class has at least two loans.
    """
    joined_df = loans = loans.select(group_col, "label", "score", "baseline_score")
    for score_col in ("score", "baseline_score"):
        score = F.col(score_col).cast("double").alias("score")
        placements = _compute_placements(
            loans.select(group_col, "label", score), group_col
        )
        joined_df = join_lookup(
            joined_df.withColumn("point", F.struct(group_col, score)),
            placements,
            "point",
        )
        joined_df = joined_df.withColumn(
            score_col, F.col("by_label")[F.col("label").cast("int")]
        ).drop("by_label")

    model = F.col("score")
    baseline = F.col("baseline_score")
    is_default = F.col("label") == 1
    gain = F.avg(F.when(is_default, model - baseline))
    gain_error = _standard_error(model - baseline)
    return joined_df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.when(is_default, model)).alias("roc_auc"),
        _standard_error(model).alias("roc_auc_error"),
        F.avg(F.when(is_default, baseline)).alias("baseline_roc_auc"),
        gain.alias("gain"),
        gain_error.alias("gain_error"),
        (gain - _Z_SCORE_95 * gain_error).alias("gain_low"),
        (gain + _Z_SCORE_95 * gain_error).alias("gain_high"),
    )


def compute_swap_sets(loans: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return the count and default rate of loans ``flagged_by`` both models, one or neither at each named threshold.

    A score equal to the threshold is flagged. Empty sets are omitted.
    """
    operating_point = F.explode(typed_literal(thresholds, "map<string, double>")).alias(
        "operating_point", "threshold"
    )
    model, baseline = (
        F.col(score_col) >= F.col("threshold")
        for score_col in ("score", "baseline_score")
    )
    flagged_by = (
        F.when(model & baseline, "both")
        .when(model, "model")
        .when(baseline, "baseline")
        .otherwise("neither")
    )
    return (
        loans.select("label", "score", "baseline_score", operating_point)
        .groupBy("operating_point", "threshold", flagged_by.alias("flagged_by"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("n_positive"),
            F.avg("label").alias("default_rate"),
        )
    )


def _compute_placements(scores: DataFrame, group_col: str) -> DataFrame:
    """Return the placement values of a repaid and a defaulted loan at each ``point`` (group and score)."""
    repaid_placement = F.try_divide(F.col("tp") - F.col("n_positive") / 2, "tp_overall")
    defaulted_placement = 1 - F.try_divide(
        F.col("fp") - F.col("n_negative") / 2, "fp_overall"
    )
    points = compute_curve_points(scores.withColumns(class_indicators()), [group_col])
    return points.select(
        F.struct(group_col, "score").alias("point"),
        F.array(repaid_placement, defaulted_placement).alias("by_label"),
    )


def _standard_error(placement: Column) -> Column:
    repaid, defaulted = (F.when(F.col("label") == label, placement) for label in (0, 1))
    return F.sqrt(
        sum(
            F.try_divide(F.var_samp(values), F.count(values))
            for values in (repaid, defaulted)
        )
    )
