"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.batches import stratified_limit, materialize

MAX_LABELLED = 200_000


def is_held_out() -> Column:
    """Return a predicate that is true for the 25% of ``doc_id`` values held out for evaluation, and false for nulls."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for a hash-based sample of at most ``max_labelled`` ids.

    Labels must be 0 or 1. Other values, null ids and ids with conflicting labels are dropped. The size
    limit makes the labels safe to broadcast, which avoids shuffling the text.
    """
    valid = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    ).groupBy("doc_id")
    valid = valid.agg(
        (F.min(label_col) == 1).alias("label"),
        (F.max(label_col) == 1).alias("any_label"),
    )
    valid = valid.filter(F.col("label") == F.col("any_label")).drop("any_label")
    sampled = materialize(
        stratified_limit(
            valid, "doc_id", [F.xxhash64("doc_id"), "doc_id"], max_labelled
        ),
        "labels",
    )
    return docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled), "doc_id"
    )
