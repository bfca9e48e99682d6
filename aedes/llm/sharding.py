"""Deal documents into shards of equal row counts, keeping linked documents together.

Balanced label propagation: every document starts in a shard drawn from its
key, and each group of linked documents moves to the shard where most of its
members are.  In each round, groups for which a shard has no room move on whole
to shards that have, until all fit or no move helps.  The few large groups are
placed first, by size, and only those that fit in no shard are cut.  At the end
shards above their quota hand over unlinked documents, so that counts differ by
one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.llm.text import stored

ROWS_PER_SLICE = 400
# A group of more than this part of a shard is large; there are at most so many in each shard.
LARGE = 50


def _draw(*cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / (1 << 30)


def _by_shard(values: list[int]) -> Column:
    """Look up a number for the column ``shard`` in a short list."""
    return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("shard"))


def number_rows(df: DataFrame, order: Column, slices: int, size: Column | None = None) -> DataFrame:
    """Number the rows of each ``shard`` from 0 as ``rank``, along ``order`` (0 to 1), without gathering a shard in one task.

    ``order`` is cut into slices; only the slices' row counts are summed per shard.
    A row takes ``size`` numbers, and its rank is the first.
    """
    size = F.lit(1) if size is None else size
    cut = df.withColumn("_slice", F.floor(order * slices).cast("int"))
    counts = cut.groupBy("shard", "_slice").agg(F.sum(size).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_slice")) - F.col("_n")
    inside = Window.partitionBy("shard", "_slice").orderBy(order, *[c for c in df.columns if c != "shard"])
    numbered = cut.withColumn("_in", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size)
    counts = counts.select("shard", "_slice", before.alias("_before"))
    return numbered.join(counts, ["shard", "_slice"]).withColumn("rank", F.col("_before") + F.col("_in")).drop("_slice", "_in", "_before")


def place_large(sizes: list[int], quota: list[int]) -> list[list[tuple[int, int]]]:
    """The shards of each group and its rows there: one shard if any has room for it, else as few as possible."""
    free, places = list(quota), [[] for _ in sizes]
    for g in sorted(range(len(sizes)), key=lambda g: -sizes[g]):
        left = sizes[g]
        while left:
            fits = [s for s, f in enumerate(free) if f >= left]
            s = min(fits, key=free.__getitem__) if fits else free.index(max(free))
            n = min(left, free[s])
            places[g].append((s, n))
            free[s] -= n
            left -= n
    return places


def settle(groups: DataFrame, room: list[int], slices: int) -> DataFrame:
    """Move whole groups (``link``, ``n`` rows, ``shard``) out of shards without room, until all fit or no move helps."""
    moved, least, turn = groups, None, 0
    while True:
        rows = {r.shard: r.n for r in moved.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        over = [max(0, rows.get(s, 0) - r) for s, r in enumerate(room)]
        free = [max(0, r - rows.get(s, 0)) for s, r in enumerate(room)]
        if least is not None and sum(over) >= least:
            return groups
        groups, least, turn = moved, sum(over), turn + 1
        if not least:
            return groups
        # Those that leave are spread over the free room in proportion.
        ranked = number_rows(groups, _draw(F.lit(turn), "link"), slices, F.col("n"))
        past = F.col("rank") - _by_shard(room)
        aim = (F.greatest(past, F.lit(0)) + _by_shard([sum(over[:s]) for s in range(len(room))])) * (sum(free) / least)
        to = F.size(F.filter(F.array(*[F.lit(float(e)) for e in accumulate(free)]), lambda e: e <= aim))
        shard = F.when(past + F.col("n") > 0, F.least(to, F.lit(len(room) - 1))).otherwise(F.col("shard"))
        moved = stored(ranked.select("link", "n", shard.alias("shard")), "shards")


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps) to documents with a ``link`` column.

    Rows of equal ``link`` are linked; a null link, or one of a single row, links
    nothing.  A group is cut only if no shard has room for it, and then fills
    whole shards; without enough unlinked rows to even out the shards, a few
    small groups are cut too.  Repeated rows and null ids get slots of their own;
    which of two equal rows gets which is open.  Columns that ``docs`` has by the
    two names are replaced.  An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    docs = stored(docs.withColumn("shard", F.floor(_draw(*columns) * shards).cast("int")), "shards")
    total = docs.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    slices = max(1, total // shards // ROWS_PER_SLICE)
    votes = docs.where("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    groups = stored(votes.groupBy("link").agg(
        F.sum("n").alias("n"), F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("shard")).where("n > 1"), "shards")

    is_large = F.col("n") > total // shards // LARGE
    large = groups.where(is_large).select("link", "n").collect()
    places = place_large([r.n for r in large], quota)
    room = [q - sum(n for p in places for at, n in p if at == s) for s, q in enumerate(quota)]
    cut = [g for g, p in enumerate(places) if len(p) > 1]
    homes = settle(groups.where(~is_large), room, slices).select("link", F.col("shard").alias("_home"), F.lit(None).cast("int").alias("_cut"), F.lit(False).alias("_large"))
    if large:
        placed = [(r.link, p[0][0], cut.index(g) if g in cut else None, True) for g, (r, p) in enumerate(zip(large, places))]
        homes = homes.union(docs.sparkSession.createDataFrame(placed, homes.schema))
    state = docs.join(stored(homes, "shards"), "link", "left").withColumn("shard", F.coalesce("_home", "shard"))
    # Linked rows come first in a shard, so those beyond the quota are unlinked while there are any, and never of large groups.
    order = F.when(F.col("_large"), _draw(F.lit(1), *columns) / 4).when(F.col("_home").isNotNull(), 0.25 + _draw("link") / 4).otherwise(
        0.5 + _draw(F.lit(1), *columns) / 2)
    state = stored(state.select(*columns, "shard", "_cut", order.alias("_order")), "shards")
    if cut:
        pieces = [piece for g in cut for piece in places[g]]
        starts = [sum(large[g].n for g in cut[:k]) for k in range(len(cut))]
        rows = number_rows(state.where("_cut is not null").withColumn("shard", F.col("_cut")), _draw(F.lit(2), *columns), max(1, total // ROWS_PER_SLICE))
        at = F.col("rank") + _by_shard(starts)
        piece = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in accumulate(n for _, n in pieces)]), lambda e: e <= at))
        rows = rows.withColumn("shard", F.get(F.array(*[F.lit(s) for s, _ in pieces]), piece))
        state = stored(state.where("_cut is null").unionByName(rows.select(*state.columns)), "shards")

    ranked = stored(number_rows(state.drop("_cut"), F.col("_order"), slices).drop("_order"), "shards")
    rows = {r.shard: r["count"] for r in ranked.groupBy("shard").count().collect()}
    have = [rows.get(s, 0) for s in range(shards)]
    over = [max(0, h - q) for h, q in zip(have, quota)]
    free = [max(0, q - h) for h, q in zip(have, quota)]
    surplus = F.col("rank") - _by_shard(quota) + _by_shard([sum(over[:s]) for s in range(shards)])
    ends = list(accumulate(free))
    target = F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends]), lambda e: e <= surplus))
    at = F.struct(target.alias("shard"), (surplus - F.get(F.array(*[F.lit(e - f - min(h, q)).cast("long") for e, f, h, q in
                                                                   zip(ends, free, have, quota)]), target)).alias("slot"))
    place = F.when(F.col("rank") < _by_shard(quota), F.struct("shard", F.col("rank").alias("slot"))).otherwise(at)
    return ranked.withColumn("_at", place).select(*columns, F.col("_at.shard").cast("int").alias("shard"), F.col("_at.slot").cast("long").alias("slot"))
