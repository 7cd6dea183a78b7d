"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``links (a, b)`` but the smallest.

    Nodes are longs.  Each round lets every node point its larger neighbours,
    then its smaller ones, at the smallest node it sees; the rounds needed
    grow with the logarithm of the graph's size.  Minima are aggregated
    before the shuffle and joined back, so a node with very many neighbours
    never meets them all in one task.  A round's edges are written to the
    shared folder, which also cuts the lineage.  Repeated links and links of
    a node to itself change nothing.  No link gives no row.
    """
    pointing = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    edges = materialize(links.where("a != b").select(*pointing).distinct(), "components")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        large = both.join(_smallest(both), "node").where("component > node").select(
            F.col("component").alias("node"), F.col("smallest").alias("component")).distinct()
        lowest = _smallest(large)
        small = large.join(lowest, "node").where("component != smallest").select(
            F.col("component").alias("node"), F.col("smallest").alias("component"))
        edges = materialize(small.unionByName(lowest.withColumnRenamed("smallest", "component")).distinct(), "components")
    return edges


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return edges.groupBy("node").agg(F.min("component").alias("smallest")).select(
        "node", F.least("node", "smallest").alias("smallest"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
