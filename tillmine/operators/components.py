"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step rewires edges towards smaller nodes without increasing the edge count, and long chains
shrink geometrically. Only a node's minimum neighbour is needed, so its neighbours are never
collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.operators.ordering import with_group_aggregates
from tillmine.runtime.sizing import SizedFrame, measure


def connected_components(edge_list: DataFrame | SizedFrame) -> SizedFrame:
    """Return `(node, root)` component assignments for a two-column undirected edge list.

    `root` is the smallest node of the component. Roots themselves have no row.
    """
    edge_list = measure(edge_list)
    cols = edge_list.frame.columns
    oriented = edge_list.frame.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("root")
    )
    edges = edge_list.derive(oriented.where(F.col("node") != F.col("root")))
    while not _is_star_forest(edges.frame):
        edges = measure(_small_star(edges.summarize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges.select(F.inline(F.array(F.struct("node", "root"), reverse_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = F.bool_or(F.col("root") < F.col("node")) & (F.count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("inner"))
    return nodes.where("inner").isEmpty()


def _with_smallest_neighbour(edges: SizedFrame) -> DataFrame:
    return with_group_aggregates(edges, {"smallest": F.min("root")}, ["node"]).frame


def _large_star(edges: SizedFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_smallest_neighbour(
        edges.summarize(_symmetrize_edges(edges.frame), growth=2)
    )
    return neighbours.where(F.col("root") > F.col("node")).select(
        F.col("root").alias("node"), F.least("smallest", "node").alias("root")
    )


def _small_star(edges: SizedFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired = _with_smallest_neighbour(edges).select(
        F.explode(F.array("node", "root")).alias("node"),
        F.col("smallest").alias("root"),
    )
    return rewired.where(F.col("node") != F.col("root")).distinct()
