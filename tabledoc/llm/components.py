"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledoc.llm.frames import Store
from tabledoc.operators.joins import lookup_join
from tabledoc.sources.scratch import materialize


def connected_components(edge_list: DataFrame, store: Store = materialize) -> DataFrame:
    """Map each ``node`` in a two-column numeric edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the longest path, and each one is
    materialized to shared storage. Skew from high-degree nodes is handled by partial aggregation and a salted join.
    """
    non_loop_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = store(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )
    return lookup_join(neighbours, min_neighbours, ["node"], spread_by="neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return (
        larger_neighbours.select("neighbour", "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "neighbour"))
    return (
        smaller_neighbours.select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
