"""Cluster vectors around centroids in exact integer arithmetic, with Spark's own expressions.

Vectors are scaled to integers, so sums do not depend on the order in which
rows arrive and every run, on any cluster, finds the same clusters.  A round
reads all vectors once and brings one row of sums per cluster to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aedes.llm.text import stored

# Larger components could overflow a squared distance over 64 of them, or a sum over 2**36 rows.
MAX_COMPONENT = 2**27


def integer_vectors(rows: DataFrame, vector: str, dims: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, the vector as integers ``floor(scale * x)``.

    Left out are vectors that are null, have another length than ``dims``, or
    hold a null, an infinity, NaN or a component beyond ``MAX_COMPONENT``.
    """
    scaled = F.transform(F.col(vector), lambda x: F.lit(float(scale)) * x.cast("double"))
    usable = (F.size("s") == dims) & F.forall("s", lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False)))
    kept = rows.select("vec_id", scaled.alias("s")).where(F.coalesce(usable, F.lit(False)))
    return kept.select("vec_id", F.transform("s", lambda x: F.floor(x).cast("long")).alias("v"))


def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda total, d: total + d)


def assign_clusters(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``vectors`` with ``nearest``: the squared distance to the nearest centroid and its number, ties to the smaller."""
    literals = F.expr("array(" + ",".join("array(" + ",".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")
    distances = F.transform(literals, lambda c, i: F.struct(_squared_distance(F.col("v"), c).alias("distance"), i.alias("cluster")))
    return vectors.withColumn("nearest", F.array_min(distances))


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [r["v"] for r in vectors.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(k).collect()]


def _as_long(total: int) -> int | None:
    return total if total < 2**63 else None


def _moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floor of each cluster's mean vector; an empty cluster keeps its centroid."""
    dims = len(centroids[0])
    flat = assign_clusters(vectors, centroids).select("nearest.cluster", *[F.col("v")[d].alias(f"v{d}") for d in range(dims)])
    sums = flat.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"v{d}").alias(f"v{d}") for d in range(dims)])
    moved = list(centroids)
    for row in sums.collect():  # one row a cluster
        moved[row["cluster"]] = [row[f"v{d}"] // row["n"] for d in range(dims)]
    return moved


def centroid_clusters(rows: DataFrame, vector: str = "embedding", dims: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of every usable vector of ``rows`` (``vec_id`` and the column ``vector``).

    The first centroids are the ``k`` vectors whose ids have the smallest
    seeded hashes.  Returns ``vec_id``, ``cluster``, ``distance`` (squared, in
    scaled integers), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all; null if beyond a long) and ``centroid``.

    ``integer_vectors`` says which vectors are left out.  Rows that share an id
    each come back.  Fewer than ``k`` vectors give as many clusters as there are
    vectors, equal vectors share the first of equal centroids, and an empty
    table gives an empty table.  Other columns of ``rows`` do not matter.
    """
    vectors = stored(integer_vectors(rows, vector, dims), "vectors")
    centroids = _first_centroids(vectors, k, seed) or [[0] * dims]
    for _ in range(rounds):
        centroids = _moved_centroids(vectors, centroids)
    assigned = stored(assign_clusters(vectors, centroids).select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in sums.collect()}  # one row a cluster
    total = _as_long(sum(inertia.values()))
    summary = [(c, _as_long(inertia.get(c, 0)), total, v) for c, v in enumerate(centroids)]
    table = rows.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
