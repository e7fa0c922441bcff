"""Dictionary encoding for categorical features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import column, typed_literal
from arrears.operators.joins import join_lookup
from arrears.operators.running import (
    MAX_BUCKETS,
    with_range_bucket,
    with_running_totals,
)
from arrears.sources.workspace import checkpoint

# A feature's dictionary is inlined in the query plan up to these limits; larger ones are joined.
MAX_INLINE_CATEGORIES = 256
MAX_INLINE_BYTES = 256 * 1024

_CATEGORIES_PER_TASK = 1_000_000
_BYTES_PER_ENTRY = 64


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature_name``, ``category`` and ``n_rows`` for each non-null value, in one scan of all features."""
    values = F.map_from_arrays(
        typed_literal(features, "array<string>"),
        F.array(*map(column, features)).cast("array<string>"),
    )
    return (
        df.select(F.explode(values).alias("feature_name", "category"))
        .filter(F.col("category").isNotNull())
        .groupBy("feature_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )


def build_dictionary(
    df: DataFrame,
    features: Sequence[str],
    categories_per_task: int = _CATEGORIES_PER_TASK,
) -> DataFrame:
    """Return the ``count_categories`` result with a zero-based ``code`` within each feature, in code point order.

    Above ``categories_per_task`` categories, sampled range bounds distribute the numbering across tasks.
    """
    counts = checkpoint(count_categories(df, features))
    n_categories = counts.count()
    if n_categories <= categories_per_task:
        window = Window.partitionBy("feature_name").orderBy("category")
        ranked_df = counts.withColumn("place", F.row_number().over(window))
    else:
        bounds = (
            counts.select("category")
            .sample(min(1 / categories_per_task, MAX_BUCKETS / n_categories), seed=0)
            .collect()
        )
        bucketed_df = with_range_bucket(
            counts, "category", [bound for (bound,) in bounds]
        )
        ranked_df = with_running_totals(
            bucketed_df, {"place": F.lit(1)}, order=["category"], by=["feature_name"]
        )
    return ranked_df.select(
        "feature_name",
        "category",
        (F.col("place") - 1).cast("int").alias("code"),
        "n_rows",
    )


def known_categories(
    dictionary: DataFrame, features: Sequence[str], max_bytes: int
) -> dict[str, list[str]]:
    """Collect each feature's categories in code order. Raise ``ValueError`` if their size exceeds ``max_bytes``."""
    size_bytes = (
        dictionary.agg(F.sum(F.octet_length("category") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )
    if size_bytes > max_bytes:
        raise ValueError(
            f"the categories take {size_bytes} bytes, more than the {max_bytes} that a model can hold"
        )
    return _collect_categories(dictionary, features)


def encode_category(value: Column, categories: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in a short category list, or null if it is null or not listed."""
    return (
        F.nullif(
            F.array_position(typed_literal(categories, "array<string>"), value),
            F.lit(0),
        ).cast("int")
        - 1
    )


def with_category_codes(
    df: DataFrame, dictionary: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Append ``category_codes``: the code of each feature, null for a null or unseen category."""
    sizes = dictionary.groupBy("feature_name").agg(
        F.count("*").alias("entries"), F.sum(F.octet_length("category")).alias("bytes")
    )
    is_too_large = (F.col("entries") > MAX_INLINE_CATEGORIES) | (
        F.col("bytes") > MAX_INLINE_BYTES
    )
    join_features = {row.feature_name for row in sizes.filter(is_too_large).collect()}
    inline_features = [name for name in features if name not in join_features]
    inline_categories = _collect_categories(
        dictionary.filter(F.col("feature_name").isin(inline_features)), inline_features
    )

    joined_df, codes = df, []
    for position, name in enumerate(features):
        if name in inline_categories:
            codes.append(encode_category(column(name), inline_categories[name]))
        else:
            lookup_df = dictionary.filter(F.col("feature_name") == name).select(
                "category", "code"
            )
            joined_df = join_lookup(
                joined_df, lookup_df.toDF(name, f"_code_{position}"), name
            )
            codes.append(F.col(f"_code_{position}"))
    return joined_df.select(
        *map(column, df.columns),
        F.array(*codes).cast("array<int>").alias("category_codes"),
    )


def _collect_categories(
    dictionary: DataFrame, features: Sequence[str]
) -> dict[str, list[str]]:
    categories: dict[str, list[str]] = {name: [] for name in features}
    for name, category in sorted(
        dictionary.select("feature_name", "category").collect()
    ):
        categories[name].append(category)
    return categories
