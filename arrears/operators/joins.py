"""Helpers for joining lookup tables with unique keys and for filtering rows by key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import column

MAX_PUSHED_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000


def join_unique(
    df: DataFrame, lookup_dfs: Iterable[DataFrame], key: str, how: str = "left"
) -> DataFrame:
    """Join DataFrames that each have one row per join key.

    Unique keys cannot be skewed, so the joins reuse the partitioning of the upstream aggregations.
    """
    for lookup_df in lookup_dfs:
        df = df.join(lookup_df, key, how)
    return df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table with unique keys to a DataFrame that may be skewed on any key, including null.

    Adaptive query execution splits a skewed join partition only when both sides come directly from
    a shuffle. A freshly aggregated lookup does not, as it is already partitioned by the join key.
    Adding the key's hash to the join condition forces a shuffle of the (already aggregated) lookup,
    so the rows of a hot key can be split across tasks.
    """
    left_key = column(key)
    right_key = F.col("_lookup_key")
    join_condition = (left_key == right_key) & (
        F.xxhash64(left_key) == F.xxhash64(right_key)
    )
    return df.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), join_condition, how
    ).drop("_lookup_key")


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in the single-column DataFrame ``keys``.

    Up to ``MAX_PUSHED_KEYS`` keys are pushed down to the scan as a predicate, which enables page skipping
    in files sorted by the key. Larger key sets use a semi join.
    """
    key_rows = keys.dropna().limit(MAX_PUSHED_KEYS + 1).collect()
    if len(key_rows) > MAX_PUSHED_KEYS:
        return join_lookup(df, keys, key, "semi")
    return df.filter(
        f"{key} IN ({', '.join(f'{value:d}' for (value,) in key_rows) or 'NULL'})"
    )


def broadcast_if_small(
    keys: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame | None:
    """Return the fixed-width ``keys`` with a broadcast hint, or None if there are more than ``max_keys`` rows."""
    return F.broadcast(keys) if keys.count() <= max_keys else None
