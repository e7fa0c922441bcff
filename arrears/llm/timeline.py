"""Skew-tolerant forward fill over each key's time-ordered events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.running import BUCKET, choose_bucket_count, with_range_bucket

_SKETCH_POINTS_PER_PERIOD = 4


def with_preceding_value(events: DataFrame, n_periods: int | None = None) -> DataFrame:
    """Append ``preceding``, the key's previous non-null value, to each (``key``, ``tick``, ``value``) event.

    At the same integer ``tick``, null values sort after non-null ones; a key may have at most one of each per
    tick. Events are range-bucketed into ``n_periods`` periods with roughly equal row counts (by default a few per
    task), so periods are shorter where events are dense. Each key's events are sorted within a period, and each
    period is seeded with the last value from earlier periods. Period boundaries never affect the result.

    ``events`` is scanned three times, so it should be materialized first.
    """
    events = with_range_bucket(
        events,
        "tick",
        _compute_period_boundaries(
            events, n_periods or choose_bucket_count(events.sparkSession)
        ),
    )
    tick_with_value = F.when(F.col("value").isNotNull(), F.col("tick"))
    closing_values = events.groupBy("key", BUCKET).agg(
        F.max_by("value", tick_with_value).alias("value")
    )

    # This window has one row per key and period, so hot keys do not skew it.
    last_value = F.last("value", ignorenulls=True)
    preceding_frame = (Window.unboundedPreceding, -1)
    period_window = (
        Window.partitionBy("key").orderBy(BUCKET).rowsBetween(*preceding_frame)
    )
    opening_values = closing_values.withColumn(
        "value", last_value.over(period_window)
    ).filter(F.col("value").isNotNull())

    # Opening values have a null tick, so they sort first within their period.
    event_window = (
        Window.partitionBy("key", BUCKET)
        .orderBy("tick", F.col("value").isNull())
        .rowsBetween(*preceding_frame)
    )
    timeline = events.unionByName(opening_values, allowMissingColumns=True)
    return (
        timeline.withColumn("preceding", last_value.over(event_window))
        .dropna(subset="tick")
        .drop(BUCKET)
    )


def _compute_period_boundaries(events: DataFrame, n_periods: int) -> list[int]:
    quantiles = [period / n_periods for period in range(n_periods)]
    return (
        events.agg(
            F.percentile_approx(
                "tick", quantiles, _SKETCH_POINTS_PER_PERIOD * n_periods
            )
        ).first()[0]
        or []
    )
