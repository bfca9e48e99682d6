"""Find benchmark passages in documents by Wu-Manber search over words.

For every window length the search keeps a table of how far it may jump from a
pair of words without missing a window.  Where it may not jump, the windows
that end in that pair are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from aedes.llm.text import Words, byte_classes, mix, slices

# Runs of ASCII digits, letters (lower-cased) and anything beyond ASCII.
PLAIN_WORDS = byte_classes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)], fold_case=True)
ITEM_BYTES = 2_000_000
JUMP_BITS = 20
LANE = 512


def _pairs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the last ``size`` (1 or 2) words at each place; the first place of a pair is its second word."""
    if size == 1:
        return mix(words + np.uint64(1))
    return mix(words[1:] + mix(words[:-1] + np.uint64(1)))


def build_tables(items: list[tuple[int | None, str | None]], window: int) -> list[tuple]:
    """For each window length: the length, jumps, sorted suffix hashes, windows in that order, and each window's items."""
    words = Words(pa.array([t for _, t in items], pa.string()), PLAIN_WORDS)
    windows: dict[int, dict[tuple, set]] = defaultdict(dict)
    for (item, _), a, b in zip(items, words.rows[:-1], words.rows[1:]):
        size = min(window, int(b - a))
        for i in range(a, b - size + 1) if size else ():
            windows[size].setdefault(tuple(words.hashes[i : i + size].tolist()), set()).add(item)
    tables = []
    for size, found in sorted(windows.items()):
        grid = np.array(list(found), np.uint64).reshape(len(found), size)
        block = min(2, size)
        jumps = np.full(1 << JUMP_BITS, size - block + 1, np.uint8)
        for end in range(block, size + 1):
            at = _pairs(np.ascontiguousarray(grid[:, end - block : end]).reshape(-1), block)[:: block]
            np.minimum.at(jumps, at & np.uint64((1 << JUMP_BITS) - 1), size - end)
        order = np.argsort(at, kind="stable")
        owners = list(found.values())
        tables.append((size, jumps, at[order], grid[order], [sorted(x for x in owners[i] if x is not None) for i in order]))
    return tables


def find_windows(words: np.ndarray, table: tuple) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window ends in ``words`` and which window it is; stretches of text are searched in lockstep."""
    size, jumps, suffixes, grid, _ = table
    block = min(2, size)
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    suffix = np.zeros(len(words), np.uint64)
    suffix[block - 1 :] = _pairs(words, block)
    jump = jumps[suffix & np.uint64((1 << JUMP_BITS) - 1)]
    at = np.arange(size - 1, len(words), LANE)
    stop = np.minimum(at + LANE, len(words))
    ends = []
    while len(at):
        step = jump[at]
        ends.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.concatenate(ends)
    place, last = np.searchsorted(suffixes, suffix[ends]), np.searchsorted(suffixes, suffix[ends], side="right")
    hits, which = [], []
    while True:
        left = place < last
        ends, place, last = ends[left], place[left], last[left]
        if not len(ends):
            break
        same = np.ones(len(ends), bool)
        for k in range(size):
            same &= words[ends - k] == grid[place, size - 1 - k]
        hits.append(ends[same])
        which.append(place[same])
        place = place + 1
    return (np.concatenate(hits), np.concatenate(which)) if hits else (np.empty(0, np.int64), np.empty(0, np.int64))


def mark_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                            keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (ranges of words inside benchmark windows) and ``hit_items`` to every document.

    ``items`` has ``item_id`` and ``text``.  A window is ``window`` words in a row of an
    item, or all its words if it has fewer.  Null and empty texts have no words
    and match nothing; an item without id marks words but is not listed.
    ``keep`` names the columns to return (all by default).  Items are broadcast in
    parts of about ``ITEM_BYTES`` of text; each part is one more pass over the
    same rows, without a shuffle.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "hit_spans", "hit_items")
    items = items.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    parts = max(1, -(-total // ITEM_BYTES))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    extra = [StructField("n_words", LongType()), StructField("hit_spans", ArrayType(span)), StructField("hit_items", ArrayType(LongType()))]
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        tables = spark.sparkContext.broadcast(build_tables([tuple(r) for r in rows], window))
        names = [c for c in out.columns if c not in ("n_words", "hit_spans", "hit_items")]
        if keep is not None and part == parts - 1:
            names = [c for c in names if c in keep]
        schema = StructType([*[out.schema[c] for c in names], *extra])
        out = out.mapInArrow(_searcher(tables, names, text_col, to_arrow_schema(schema)), schema)
    return out


def _searcher(tables, names: list[str], text_col: str, schema: pa.Schema):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words = Words(batch.column(text_col), PLAIN_WORDS)
            n = batch.num_rows
            # One empty word between rows keeps windows from crossing them.
            row = words.row_of_word()
            spaced = np.zeros(len(words.hashes) + n, np.uint64)
            spaced[np.arange(len(row)) + row] = words.hashes
            first = words.rows[:-1] + np.arange(n)
            edges = np.zeros(len(spaced) + 1, np.int64)
            found = [set() for _ in range(n)]
            if "hit_spans" in batch.schema.names:  # from an earlier part of the items
                for r, (spans, known) in enumerate(zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())):
                    found[r].update(known)
                    for s in spans:
                        edges[first[r] + s["start"]] += 1
                        edges[first[r] + s["end"]] -= 1
            for table in tables.value:
                ends, which = find_windows(spaced, table)
                np.add.at(edges, ends - table[0] + 1, 1)
                np.add.at(edges, ends + 1, -1)
                for r, w in set(zip((np.searchsorted(first, ends, side="right") - 1).tolist(), which.tolist())):
                    found[r].update(table[4][w])
            hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            turns = np.flatnonzero(hit[1:] != hit[:-1])
            spans = [[] for _ in range(n)]
            for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()):
                r = int(np.searchsorted(first, a, side="right")) - 1
                spans[r].append({"start": a - int(first[r]), "end": b - int(first[r])})
            new = {"n_words": np.diff(words.rows), "hit_spans": spans, "hit_items": [sorted(f) for f in found]}
            columns = [batch.column(c) for c in names] + [pa.array(new[c], schema.field(c).type) for c in new]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return search
