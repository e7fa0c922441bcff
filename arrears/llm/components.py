"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses a partial min aggregation and a join that adaptive query execution can split on skew,
so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.batches import materialize
from arrears.operators.joins import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its component, given edges from ``id`` to a smaller ``other_id``.

    The smallest id itself has no output row. ``edges`` is read several times, so materialize it first.
    """
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("other_id").alias("id"), F.col("id").alias("other_id")
    )
    return edges.select(F.inline(F.array(F.struct("id", "other_id"), reversed_edge)))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.min("other_id").alias("least"), F.count("*").alias("degree"))
    )
    return (
        nodes.filter((F.col("least") < F.col("id")) & (F.col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    min_ids = edges.groupBy("id").agg(F.min("other_id")).toDF("other_id", "least")
    return join_lookup(edges, min_ids, "other_id").select(
        "id", F.coalesce("least", "other_id").alias("other_id")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_ids = edges.groupBy("id").agg(F.min("other_id").alias("least"))
    src_id = F.when(F.col("other_id") == F.col("least"), F.col("id")).otherwise(
        F.col("other_id")
    )
    return (
        join_lookup(edges, min_ids, "id")
        .select(src_id.alias("id"), F.col("least").alias("other_id"))
        .distinct()
    )
