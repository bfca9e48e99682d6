"""The prefix forest of MinHash paths against a plain comparison of all prefixes."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aedes.llm.components import connected_components
from aedes.llm.near_duplicates import PATH, TREES, forest_links, near_duplicates, shared_depth, shingles, shortest_prefix, tree_paths


def test_classes_below_a_node_are_linked_at_every_depth(spark):
    draw = random.Random(3)
    # Values of few kinds, so that paths share prefixes of all lengths; half of the classes share whole paths.
    paths = {i: [[draw.choice([7, 300]) if i % 2 else 5 for _ in range(PATH)] for _ in range(TREES)] for i in range(60)}
    coded = [(i, b"".join(bytes([t]) + b"".join(v.to_bytes(2, "big") for v in path) for t, path in enumerate(trees))) for i, trees in paths.items()]
    frame = spark.createDataFrame(coded, "a long, paths binary").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # nodes then span several tasks
    try:
        links = forest_links(frame, 3).cache()
        assert links.count() > 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for depth in range(3, PATH + 1):
        found = connected_components(links.where(F.col("depth") >= depth).select("a", F.get("firsts", F.lit(depth - 3)).alias("b")))
        roots = {r.node: r.root for r in found.collect()}
        want = {i: i for i in paths}
        changed = True
        while changed:
            changed = False
            for i in paths:
                for j in paths:
                    if want[j] < want[i] and any(a[:depth] == b[:depth] for a, b in zip(paths[i], paths[j])):
                        want[i], changed = want[j], True
        assert {i: roots.get(i, i) for i in paths} == want


def test_prefixes_shorten_until_enough_pairs_meet():
    assert shortest_prefix(0.8, 0.995) == 6 and shortest_prefix(0.5, 0.995) == 2
    for threshold in (0.5, 0.6, 0.7, 0.8, 0.9, 0.95):
        for recall in (0.9, 0.99, 0.995):
            meets = [1 - (1 - threshold**depth) ** TREES >= recall for depth in range(1, PATH + 1)]
            assert shortest_prefix(threshold, recall) == max(1, sum(meets)), (threshold, recall)


def test_a_pair_that_meets_late_is_found_among_many_that_meet_early(spark):
    draw = random.Random(5)
    pairs = []
    for _ in range(1200):  # made-up words; 90 of 110 n-grams are common
        words = [str(draw.randrange(10**9)) for _ in range(114)]
        pairs.append((" ".join(words[:104]), " ".join(words[:94] + words[104:])))
    sets, bounds = shingles(pa.array([text for pair in pairs for text in pair]), 5)
    paths = tree_paths(sets, bounds)
    depths = shared_depth(paths[::2], paths[1::2]).max(1)
    late = np.flatnonzero((depths >= shortest_prefix(0.8, 0.995)) & (depths < PATH))[:1]
    chosen = [*np.flatnonzero(depths == PATH)[:400].tolist(), *late.tolist()]
    assert len(chosen) == 401
    docs = spark.createDataFrame([(k, text) for k in chosen for text in pairs[k]], "pair int, text string")
    found = near_duplicates(docs).groupBy("pair").agg(F.count_distinct("group").alias("groups"), F.sum("links").alias("links"))
    assert found.where("groups = 1 and links = 2").count() == 401
