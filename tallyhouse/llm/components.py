"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so skew from high-degree nodes is handled by map-side aggregation and
adaptive query execution. Each step is materialized to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import Store
from tallyhouse.operators.frames import null_safe_join


def connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``.

    ``edges`` must be materialized, with ``root < node``. Every node except a component's smallest gets exactly one row.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("root").alias("least"))
    )
    return nodes.filter("least < node AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return null_safe_join(edges, min_roots, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired_edges = (
        null_safe_join(edges, min_roots, ["node"], "inner")
        .filter("root > least")
        .select("root", "least")
    )
    return rewired_edges.union(min_roots).toDF("node", "root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))
