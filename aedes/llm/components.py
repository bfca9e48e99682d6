"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aedes.llm.text import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``m``, the least of ``neighbours`` of node ``a``, to every edge.

    The second join key makes Spark deal both sides anew, so that it can split a
    node with many neighbours over several tasks.
    """
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).withColumn("_odd", F.col("a") % 2)
    return edges.withColumn("_odd", F.col("a") % 2).join(least, ["a", "_odd"])


def _contract(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to its least one, then its lesser neighbours and itself too."""
    both = _both_ways(edges)
    links = _with_least(both.where("b > a"), both).select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    ends = F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")
    return _with_least(links, links).select(ends).select("e.a", F.col("e.m").alias("b")).where("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is the least of its neighbours or has only one."""
    nodes = _both_ways(edges).groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    return nodes.where("m < a and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for every node of ``edges`` (columns ``a`` and ``b``).

    Every round links nodes to the least node they can see, until every link
    leads to a root.  Edges stay as many as there were, and no node's neighbours
    are gathered in one row.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "components")
    while not _all_stars(edges):
        edges = stored(_contract(edges), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
