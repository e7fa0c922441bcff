"""Null-safe ratios and row-wise statistics that never raise."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The smoothing term for affordability ratio denominators, and the length of a year in days.
EPSILON = 1e-6
DAYS_PER_YEAR = 365.25


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide by ``denominator + EPSILON``, so that a zero denominator gives a large ratio instead of null."""
    return F.try_divide(numerator, denominator + EPSILON)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def years_ago(days: Column) -> Column:
    """Convert a day offset (negative for the past) to elapsed years."""
    return (0.0 - days) / DAYS_PER_YEAR


def positive_difference(value: Column, baseline: Column) -> Column:
    """Return ``max(value - baseline, 0)``, or null if either input is null."""
    return F.when(value <= baseline, 0).otherwise(F.try_subtract(value, baseline))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero in floating point, avoiding the decimal object that ``round`` allocates per value."""
    scale = 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled)
    return (
        F.when(F.abs(scaled - nearest) == 0.5, scaled + F.signum(scaled) / 2).otherwise(
            nearest
        )
        / scale
    )


def row_mean(values: Sequence[Column]) -> Column:
    """Return the row-wise mean of the non-null values."""
    return F.try_divide(_sum_non_null(values), _count_non_null(values))


def row_stddev(values: Sequence[Column]) -> Column:
    """Return the row-wise sample standard deviation of the non-null values, or null if there are fewer than two."""
    mean = row_mean(values)
    count = _count_non_null(values)
    sum_of_squares = _sum_non_null([F.pow(value - mean, 2) for value in values])
    return F.when(count > 1, F.sqrt(sum_of_squares / (count - 1)))


def _sum_non_null(values: Sequence[Column]) -> Column:
    return reduce(add, [F.coalesce(value, F.lit(0.0)) for value in values])


def _count_non_null(values: Sequence[Column]) -> Column:
    return reduce(add, [value.isNotNull().cast("int") for value in values])
