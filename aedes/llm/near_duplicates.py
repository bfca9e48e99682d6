"""Join texts whose sets of word n-grams are alike, with a MinHash LSH forest and exact verification.

Texts with the same set of n-grams form a class, which goes on as one row.  A
class has one path of MinHash values in each tree of the forest.  Sorting all
paths lays out every tree as a prefix trie: classes below one node follow each
other, at every depth.  Classes below a node are candidates.  The depth starts at
the whole path and is shortened until even pairs right at the threshold meet with
the wanted recall, so it depends on these two alone and not on the texts.

Connected candidates are compared exactly, in blocks, so that even a group of a
million near copies is spread over many tasks, and only sums and one link per
class leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aedes.llm.components import connected_components
from aedes.llm.text import Words, mix, slices, stored, text_bytes

TREES, PATH = 20, 8
BLOCK = 128


def shortest_prefix(threshold: float, recall: float) -> int:
    """The depth at which even pairs right at the threshold meet in some tree with the wanted recall."""
    depth = PATH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's word n-grams, and the rows' bounds; a shorter text is one n-gram."""
    words = Words(column)
    h, rows = words.hashes, words.rows
    count = np.diff(rows)
    sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    grams = h.copy()
    for k in range(1, n):
        following = np.zeros_like(h)
        following[: max(0, len(h) - k)] = h[k:]
        grams = mix(grams + following * np.uint64(2 * k + 1))
    short = np.flatnonzero((count > 0) & (count < n))
    for r in short:
        value = h[rows[r] : rows[r] + 1]
        for k in range(1, count[r]):
            value = mix(value + h[rows[r] + k : rows[r] + k + 1] * np.uint64(2 * k + 1))
        grams[rows[r]] = mix(value + np.uint64(count[r]))[0]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    found = grams[np.repeat(rows[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    first[bounds[:-1][sizes > 0]] = True
    return found[first], np.concatenate([[0], np.cumsum(first)])[bounds]


def tree_paths(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each (non-empty) set and tree, its path as bytes: the tree's number, then two bytes for each MinHash value."""
    values = np.zeros((len(bounds) - 1, TREES, PATH), ">u2")
    seeds = mix(np.arange(1, 2 * TREES * PATH + 1, dtype=np.uint64))
    for k in range(TREES * PATH):
        least = np.minimum.reduceat(sets * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1], bounds[:-1])
        values[:, k // PATH, k % PATH] = mix(least) & np.uint64(0xFFFF)
    trees = np.broadcast_to(np.arange(TREES, dtype=np.uint8)[:, None], (len(values), TREES, 1))
    return np.concatenate([trees, values.view(np.uint8)], axis=2)


def shared_depth(paths: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many MinHash values two paths share from the start (bytes along the last axis); none in different trees."""
    differ = np.concatenate([paths != others, np.ones((*paths.shape[:-1], 1), bool)], axis=-1)
    return np.maximum(differ.argmax(-1) - 1, 0) // 2


def _sign(batches: Iterator[pa.RecordBatch], schema: pa.Schema, text_col: str, n: int) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches, text_col, 1_000_000):
        sets, bounds = shingles(batch.column(text_col), n)
        full = np.flatnonzero(np.diff(bounds))
        keys, paths = [None] * batch.num_rows, [None] * batch.num_rows
        if len(full):
            for r, path in zip(full.tolist(), tree_paths(sets, np.append(bounds[full], len(sets)))):
                keys[r] = hashlib.blake2b(sets[bounds[r] : bounds[r + 1]], digest_size=16).digest()
                paths[r] = path.tobytes()
        new = [pa.array(np.arange(row, row + batch.num_rows)), pa.array(keys, pa.binary()), pa.array(paths, pa.binary())]
        columns = [*batch.columns, *new]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
        row += batch.num_rows


def _walk(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Walk sorted paths (``path``, ``a``) and link each class to the first one below the same node, at every depth from ``shortest``.

    The first and the last row come back with their paths, to join this stretch to its neighbours.
    """
    depths = np.arange(shortest, PATH + 1)
    schema = pa.schema([("a", pa.int64()), ("depth", pa.int32()), ("firsts", pa.list_(pa.int64())), ("path", pa.binary())])
    path, firsts = np.zeros((1, 1 + 2 * PATH), np.uint8), np.zeros((1, len(depths)), np.int64)
    path[0, 0] = 255  # no tree has this number
    ends = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("a").to_numpy()
        paths = text_bytes(batch.column("path"))[0].reshape(len(ids), -1)
        shared = shared_depth(paths, np.concatenate([path, paths[:-1]]))
        begins = np.where(shared[:, None] < depths, np.arange(1, len(ids) + 1)[:, None], 0)
        at = np.maximum.accumulate(begins, axis=0)
        known = np.concatenate([firsts, np.broadcast_to(ids[:, None], (len(ids), len(depths)))])
        found = np.take_along_axis(known, at, axis=0)
        some = np.flatnonzero(shared >= shortest)
        ends = [ends[0] if ends else (int(ids[0]), paths[0].tobytes()), (int(ids[-1]), paths[-1].tobytes())]
        path, firsts = paths[-1:].copy(), found[-1:].copy()
        lists = pa.ListArray.from_arrays(np.arange(0, (len(some) + 1) * len(depths), len(depths), dtype=np.int32), found[some].ravel())
        columns = [pa.array(ids[some]), pa.array(shared[some].astype(np.int32)), lists, pa.nulls(len(some), pa.binary())]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)
    yield pa.RecordBatch.from_pylist([{"a": a, "path": p} for a, p in ends], schema=schema)


def forest_links(paths: DataFrame, shortest: int) -> DataFrame:
    """Links between classes that share a node of the forest: ``a``, its ``depth`` and the ``firsts`` below its nodes from depth ``shortest`` on.

    ``paths`` has a class ``a`` and the ``paths`` of its trees in a row.  All trees
    are sorted together over many tasks, so a node with any number of classes may
    span several; only the two ends of each task's stretch meet in one task.
    """
    width = 1 + 2 * PATH
    each = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("paths", t * width + 1, F.lit(width)))
    nodes = paths.select("a", F.explode(each).alias("path"))
    walk = lambda b: _walk(b, shortest)
    columns = "a bigint, depth int, firsts array<bigint>, path binary"
    found = stored(nodes.repartitionByRange("path", "a").sortWithinPartitions("path", "a").mapInArrow(walk, columns), "near")
    ends = found.where("path is not null").select("a", "path").repartition(1).sortWithinPartitions("path", "a").mapInArrow(walk, columns)
    return found.where("path is null").unionByName(ends.where("path is null")).drop("path")


def similar_pairs(sets: list[np.ndarray], threshold: float, width: int = 8192) -> np.ndarray:
    """A matrix of which sets have at least this Jaccard similarity, from exact intersections."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + width))
        present = np.zeros((n, width), np.float32)
        present[owner[at:end], column[at:end] - column[at]] = 1
        common += present @ present.T
        at = end
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def _compare(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the classes of each group (rows of equal ``root``, ``i`` and ``j`` follow one another)."""

    def result(group: list[tuple]) -> pa.RecordBatch:
        ids, block, weight = (np.array([g[k] for g in group]) for k in (0, 1, 2))
        alike = similar_pairs([g[3] for g in group], threshold)
        if block.min() != block.max():  # pairs inside a block belong to that block's own group
            alike &= block[:, None] != block
        links = alike @ weight
        # One link from each class: to the least of those it reaches inside this group.
        least = np.arange(len(ids))
        while True:
            near = np.minimum(least, np.where(alike, least, len(ids)).min(1))
            near = near[near]
            if np.array_equal(near, least):
                break
            least = near
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[least[some]]), pa.array(links[some].astype(np.int64))], ["a", "b", "links"])

    key, group = None, []
    for batch in slices(batches, "text", 4_000_000):
        sets, bounds = shingles(batch.column("text"), n)
        keys = zip(*[batch.column(c).to_pylist() for c in ("root", "i", "j")])
        rows = zip(*[batch.column(c).to_pylist() for c in ("class", "block", "size")])
        for k, row, a, b in zip(keys, rows, bounds[:-1], bounds[1:]):
            if k != key and len(group) > 1:
                yield result(group)
            if k != key:
                key, group = k, []
            group.append((*row, sets[a:b].copy()))
    if len(group) > 1:
        yield result(group)


def near_duplicates(docs: DataFrame, text_col: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Add ``row`` (a number of its own), ``group`` and ``links`` to every row.

    Two texts are linked if the Jaccard similarity of their sets of ``n`` words in
    a row is at least ``threshold``; linked texts share a ``group``, which is the
    least ``row`` in it.  ``links`` counts all other rows linked to this one, copies
    included.  A text of fewer than ``n`` words is one n-gram; null texts and texts
    without words are linked to nothing.
    """
    keep = [c for c in docs.columns if c not in ("row", "group", "links")]
    rows = docs.select(*keep)
    schema = rows.select(*keep, F.lit(0).cast("long").alias("row"), F.lit(None).cast("binary").alias("_key"),
                         F.lit(None).cast("binary").alias("_paths")).schema
    arrow, shortest = to_arrow_schema(schema), shortest_prefix(threshold, recall)
    signed = stored(rows.mapInArrow(lambda b: _sign(b, arrow, text_col, n), schema), "near")

    classes = stored(signed.where("_key is not null").groupBy("_key").agg(F.count(F.lit(1)).alias("size"), F.min("row").alias("class")), "near")
    paths = signed.select("row", F.col("_paths").alias("paths")).join(classes.select(F.col("class").alias("row")), "row", "left_semi")
    forest = forest_links(stored(paths.withColumnRenamed("row", "a"), "near"), shortest)
    candidates = connected_components(forest.select("a", F.get("firsts", F.lit(0)).alias("b")))

    groups = stored(candidates.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "near")
    members = candidates.join(groups, "root").join(classes.select("class", "size"), F.col("node") == F.col("class"))
    members = members.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    texts = members.join(signed.select("row", F.col(text_col).alias("text")), F.col("class") == F.col("row"))
    other = texts.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = other.select("root", F.least("block", "k").alias("i"), F.greatest("block", "k").alias("j"), "class", "block", "size", "text")
    pairs = pairs.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    found = stored(pairs.mapInArrow(lambda b: _compare(b, n, threshold), "a bigint, b bigint, links bigint"), "near")

    links = found.groupBy("a").agg(F.sum("links").alias("others"))
    roots = connected_components(found.select("a", "b"))
    classes = classes.join(roots, F.col("class") == F.col("node"), "left").join(links, F.col("class") == F.col("a"), "left")
    classes = classes.select("_key", F.coalesce("root", "class").alias("group"), (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return signed.drop("_paths").join(classes, "_key", "left").select(
        *keep, "row", F.coalesce("group", "row").alias("group"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))
