"""Connected components by repeated links to the least neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aedes.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it can reach, for all nodes of ``edges`` (``a``, ``b``) but the roots.

    A round links each node's greater neighbours to its least neighbour, then
    its lesser ones, so long chains fold up in a few rounds.  Nodes of any type
    that can be ordered will do.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        if least.where("m < a and n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        low = greater.groupBy("a").agg(F.min("b").alias("m"))
        lesser = greater.join(low, "a").select("b", F.col("m")).where("b <> m").union(low)
        edges = materialize(lesser.toDF("a", "b").distinct())
