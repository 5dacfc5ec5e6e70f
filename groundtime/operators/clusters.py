"""Connected components of linked records, without all-pairs edges.

Two steps alternate until nothing changes. In the first, every node hands the
smallest node it knows to its larger neighbours; in the second, to its smaller
ones. Each pair of steps about halves the distance to the smallest node of the
component, so a chain of n nodes takes about log2(n) rounds. A round is two
aggregations and joins; its edges are written to the shared work folder, which
keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundtime.session import materialize


def _hand_on(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """For each edge, link the neighbour to the smallest node that `node` knows."""
    pairs = edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return pairs.where("node != other")


def _round(edges: DataFrame) -> DataFrame:
    """One pair of steps over edges that point from the larger node to the smaller."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    low = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    up = _hand_on(both.where("other > node"), low)
    top = low.where("low != node").select("node", F.col("low").alias("other"))
    edges = up.unionByName(top).distinct()
    low = edges.groupBy("node").agg(F.min("other").alias("low"))
    return _hand_on(edges, low).unionByName(low.select("node", F.col("low").alias("other"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    checksum = F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    `edges` has the columns node and other, of one orderable type, in any
    direction and with repeats. Returns node and root for every node that has
    an edge and isn't itself the smallest.
    """
    directed = edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    current = materialize(directed.distinct(), "component-edges")
    before, after = None, _state(current)
    while before != after:
        current = materialize(_round(current), "component-edges")
        before, after = after, _state(current)
    return current.select("node", F.col("other").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame, node_cols: list[str]) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` holds the node columns; `edges` holds the node columns plus a
    `hub` string, and nodes with a common hub are linked. A hub links each of
    its nodes to its smallest one, so it costs one edge per node. Returns the
    node columns, `label` (a struct of the node columns of the representative)
    and `size`.
    """
    node = F.struct(*[F.col(c) for c in node_cols])
    members = materialize(edges.select(node.alias("node"), "hub").distinct(), "component-members")
    hubs = members.groupBy("hub").agg(F.min("node").alias("other"))
    roots = component_roots(members.join(hubs, "hub").select("node", "other"))
    labels = nodes.select(node.alias("node")).join(roots, "node", "left")
    labels = labels.select("node", F.coalesce("root", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(*[F.col(f"node.{c}").alias(c) for c in node_cols], "label", "size")
