"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n iterations, versus n for label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillhouse.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given a two-column undirected edge list.

    The root is the smallest node of the component. Roots and isolated nodes have no output row.
    """
    node_cols = edges_df.columns
    edges = edges_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = edges.filter(col("node") != col("root"))
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        if _is_star_forest(edges):
            return edges


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``smallest``.

    Uses an aggregate and a join instead of a window so Spark can split the edges of high-degree
    nodes. Skew join optimization only applies if both sides come directly from a shuffle, so the
    aggregate groups by a struct-wrapped key, whose partitioning the join cannot reuse.
    """
    by_node = edges.groupBy(struct("node").alias("key")).agg(
        F.min("root").alias("smallest")
    )
    return edges.join(by_node.select("key.node", "smallest").hint("merge"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.union(edges.select("root", "node"))
    to_larger = _with_min_neighbour(bidirectional).filter(col("root") > col("node"))
    return to_larger.select(
        col("root").alias("node"), least("node", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    new_edges = _with_min_neighbour(edges).select(new_node.alias("node"), "smallest")
    return new_edges.withColumnRenamed("smallest", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    sources = edges.select("node", lit(True).alias("points"))
    endpoints = sources.union(edges.select("root", lit(False)))
    unconverged = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
