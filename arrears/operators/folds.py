"""Shuffled, stratified folds for cross-validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.running import BUCKET, choose_bucket_count, with_running_totals

FOLD = "fold"
N_FOLDS = 5
FOLDS = range(1, N_FOLDS + 1)
SEED = 42


def assign_folds(
    df: DataFrame, key: str, label_col: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return ``key``, ``label_col`` and a stratified fold from 1 to ``n_folds`` for each row. ``key`` must be unique.

    Rows are ordered by label and then by a seeded hash of their key, and assigned round-robin. Fold
    sizes therefore differ by at most one, within each class and overall, and the result does not
    depend on the order or partitioning of the input.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    leading_bits = F.shiftright(
        key_hash, 64 - choose_bucket_count(df.sparkSession).bit_length()
    )
    bucketed_df = df.select(
        key, label_col, F.struct(label_col, leading_bits).alias(BUCKET)
    )
    ranked_df = with_running_totals(
        bucketed_df, {"turn": F.lit(1)}, order=[key_hash, key]
    )
    return ranked_df.select(
        key, label_col, ((F.col("turn") - 1) % n_folds + 1).cast("int").alias(FOLD)
    )


def count_split_sizes(
    df: DataFrame, label_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return ``n_rows`` and ``n_defaults`` for each fold's ``train`` and ``valid`` splits, including empty ones."""

    def count_split(fold: int, role: str, in_split: Column) -> Column:
        return F.struct(
            F.lit(fold).alias(FOLD),
            F.lit(role).alias("role"),
            F.count_if(in_split).alias("n_rows"),
            F.count_if(in_split & (F.col(label_col) == 1)).alias("n_defaults"),
        )

    sizes = []
    for fold in range(1, n_folds + 1):
        sizes += [
            count_split(fold, "train", F.col(FOLD) != fold),
            count_split(fold, "valid", F.col(FOLD) == fold),
        ]
    return df.agg(F.array(*sizes).alias("sizes")).select(F.inline_outer("sizes"))
