"""Isotonic calibration: the non-decreasing mapping from scores to default rates that minimizes squared error."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal
from arrears.operators.running import BUCKET, with_range_bucket
from arrears.sources.workspace import checkpoint

# Pools have distinct rates, so n rows form at most about n ** (2 / 3) pools, or about n ** (1 / 3) for noisy scores.
MAX_KNOTS = 2_000_000

_POOL_SCHEMA = "low double, high double, n_positive long, n_rows long"
_RANGES_PER_MERGE = 64


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit calibration knots (``score``, ``probability``) on rows with a ``score`` in [0, 1] and a 0/1 ``label``.

    The pool adjacent violators algorithm (PAVA) can merge pools in any order. Each range partition is
    pooled independently, and the far fewer remaining pools are merged over progressively wider ranges.
    """
    valid_df = scores.filter(F.col("label").isin(0, 1) & F.col("score").between(0, 1))
    pools = valid_df.groupBy(F.col("score").cast("double").alias("low")).agg(
        F.sum("label").cast("long"), F.count("*")
    )
    pools = pools.select("low", *pools.columns).toDF(
        "low", "high", "n_positive", "n_rows"
    )
    n_partitions = (
        int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _RANGES_PER_MERGE
    )

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack: list[tuple] = []
        for batch in batches:
            for low, high, n_positive, n_rows in zip(
                *(column.to_numpy().tolist() for column in batch.columns)
            ):
                while stack and stack[-1][2] * n_rows >= n_positive * stack[-1][3]:
                    low, _, prev_n_positive, prev_n_rows = stack.pop()
                    n_positive = n_positive + prev_n_positive
                    n_rows = n_rows + prev_n_rows
                stack.append((low, high, n_positive, n_rows))
        if stack:
            yield pa.record_batch(
                list(zip(*stack)), ["low", "high", "n_positive", "n_rows"]
            )

    while n_partitions > 1:
        n_partitions = -(-n_partitions // _RANGES_PER_MERGE)
        sorted_pools = pools.repartitionByRange(
            n_partitions, "low"
        ).sortWithinPartitions("low")
        pools = checkpoint(
            sorted_pools.mapInArrow(pool_adjacent_violators, _POOL_SCHEMA)
        )
    endpoints = F.explode(F.array_distinct(F.array("low", "high"))).alias("score")
    return pools.select(
        endpoints, (F.col("n_positive") / F.col("n_rows")).alias("probability")
    )


def with_calibrated_probability(scores: DataFrame, knots: DataFrame) -> DataFrame:
    """Append ``calibrated_probability`` by linear interpolation between knots, without a shuffle.

    Scores beyond the outermost knots are clamped to them. The result is null for scores outside
    [0, 1], and for all scores if there are no knots.
    """
    knot_table = knots.limit(MAX_KNOTS + 1).toArrow().sort_by("score")
    if len(knot_table) > MAX_KNOTS:
        raise ValueError(f"the calibration has more than {MAX_KNOTS} knots")
    if not len(knot_table):
        return scores.withColumn("calibrated_probability", F.lit(None).cast("double"))

    knot_scores, rates = (
        typed_literal(knot_table[name].to_pylist(), "array<double>")
        for name in ("score", "probability")
    )
    score = F.col("score")
    lower = F.greatest(F.col(BUCKET) - 1, F.lit(0))
    upper = F.least(BUCKET, F.lit(len(knot_table) - 1))
    fraction = F.coalesce(
        F.try_divide(
            score - knot_scores[lower], knot_scores[upper] - knot_scores[lower]
        ),
        F.lit(0.0),
    )
    calibrated = F.when(
        score.between(0, 1), rates[lower] + fraction * (rates[upper] - rates[lower])
    )
    bucketed_df = with_range_bucket(scores, "score", knot_table["score"].to_pylist())
    return bucketed_df.withColumn("calibrated_probability", calibrated).drop(BUCKET)
