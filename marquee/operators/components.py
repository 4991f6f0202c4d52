"""Connected components of an undirected graph given as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log n) rounds.  Each round is a grouped ``min`` and a join - no node's
neighbourhood is ever collected - and its edges are checkpointed to the
session's checkpoint folder so lineage stays short and a lost executor only
repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours; ``u`` is the larger end."""
    ends = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    d = edges.select(F.explode(ends).alias("e")).select("e.u", "e.v")
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return d.join(m, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these; every ``u`` must be larger than its ``v``."""
    m = edges.groupBy("u").agg(F.min("v").alias("m"))
    ends = F.explode(F.array("u", "v")).alias("u")
    return edges.join(m, "u").select(ends, F.col("m").alias("v")).where("u <> v").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either the smaller end of edges or the larger end of a single one."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("n")), F.struct(F.col("v").alias("node"), F.lit(0).alias("n")))
    nodes = edges.select(F.explode(ends).alias("e")).groupBy("e.node").agg(F.sum("e.n").alias("above"), F.min("e.n").alias("least"))
    return nodes.where("above > 1 or above = 1 and least = 0").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` with ``component`` the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v``.
    Requires a checkpoint folder set on the SparkContext.
    """
    ends = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    e = ends.where("u <> v").distinct().checkpoint()
    while not _are_stars(e):
        e = _small_star(_large_star(e)).checkpoint()
    # Now every node but the smallest of each component has one edge, which leads to that one.
    labelled = nodes.join(e, nodes["node"] == e["u"], "left")
    return labelled.select("node", F.coalesce("v", "node").alias("component"))
