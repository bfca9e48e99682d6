"""Integer clustering, against a plain version."""

import hashlib
import math
import random

from aedes.llm.centroids import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, v string, distance string"


def plain(rows, dims, k, rounds, seed):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)]
    draw = lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(good, key=draw)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in good if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in good]
    within = lambda n: sum(d for _, c, d in found if c == n)
    return sorted((i, c, d, within(c), sum(d for *_, d in found), centroids[c]) for i, c, d in found)


def run(spark, rows, dims, k, rounds, seed=2):
    df = spark.createDataFrame([(i, v, "x", "x", "x") for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in centroid_clusters(df, dims=dims, k=k, rounds=rounds, seed=seed).collect())


def test_equals_a_plain_version_with_ties_copies_and_unusable_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.003, 0.0, 0.25, 2.0]) for _ in range(3)]) for i in range(60)]
    rows += [(i, [0.25, 0.25, 0.25]) for i in range(60, 90)]  # many copies of one vector
    rows += [(90, None), (91, []), (92, [1.0, 2.0]), (93, [1.0, None, 2.0]), (94, [math.nan, 0.0, 0.0]), (95, [0.0, -math.inf, 0.0]),
             (96, [1e300, 0.0, 0.0]), (97, [2.0**18, 0.0, 0.0]), (1, rows[1][1]), (2, rows[5][1])]
    assert run(spark, rows, 3, 7, 3) == plain(rows, 3, 7, 3, 2)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-4.0, 1.0])]
    assert run(spark, rows, 2, 10, 2) == plain(rows, 2, 10, 2, 2)
    assert run(spark, [], 2, 10, 2) == []
    assert run(spark, [(1, None)], 2, 10, 2) == []
