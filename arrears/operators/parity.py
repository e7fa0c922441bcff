"""Fairness metrics that compare decisions across groups of applicants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal


def compute_decision_parity(
    scores_df: DataFrame, group_col: str, thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute approval and error rates per named threshold and group from each loan's ``label`` and ``score``.

    ``group_col`` should have low cardinality; null is treated as its own group. A loan is approved if its score is
    below the threshold. ``impact_ratio`` is the group's ``approval_rate`` divided by the highest across groups.
    ``recall`` and ``false_positive_rate`` are the flagged fractions of the group's defaulted and repaid loans; they
    distinguish differences in risk from differences in treatment. A rate is null if its denominator is zero.
    """
    operating_point = F.explode(typed_literal(thresholds, "map<string, double>")).alias(
        "operating_point", "threshold"
    )
    flagged = (F.col("score") >= F.col("threshold")).cast("int")
    is_default = F.col("label") == 1
    grouped = scores_df.select(group_col, "label", "score", operating_point).groupBy(
        "operating_point", "threshold", group_col
    )
    rates_df = grouped.agg(
        F.count("*").alias("n_rows"),
        F.avg("label").alias("default_rate"),
        F.avg("score").alias("mean_score"),
        F.avg(1 - flagged).alias("approval_rate"),
        F.avg(F.when(is_default, flagged)).alias("recall"),
        F.avg(F.when(~is_default, flagged)).alias("false_positive_rate"),
    )
    max_approval_rate = F.max("approval_rate").over(
        Window.partitionBy("operating_point")
    )
    return rates_df.withColumn(
        "impact_ratio", F.try_divide("approval_rate", max_approval_rate)
    )
