"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source's documents are dealt into shards and shuffled there by a seed;
every shard is then a row of blocks with nearly the same number of tokens.
Sources get whole blocks by highest quotients, each source hands its blocks to
its shards the same way, and a shard gives its first blocks, or all of them
and then its first ones again.

Documents of one source can be a third of all rows: only their sizes per shard
meet on Spark's driver, at most ``SHARDS`` numbers for a source.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 1024
SHARD_TOKENS = 100_000
BLOCK_TOKENS = 64
SPACE = r"[\x20\x09-\x0D]"


def share_out(weights: list[float], total: float, limits: list[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a limit is split again among the rest."""
    shares, open_ = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and limits[i] > 0}
    while open_:
        left = total - sum(shares[i] for i in range(len(shares)) if i not in open_)
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * each >= limits[i]}
        for i in full or open_:
            shares[i] = limits[i] if full else weights[i] * each
        if not full:
            break
        open_ -= full
    return shares


def apportion(votes: list[float], seats: int, limits: list[int]) -> list[int]:
    """Sainte-Laguë: each next seat goes to the highest ``votes / (2 * seats + 1)``, up to a limit for each.

    Starting from the rounded shares gives the same result as from zero and
    leaves few seats to hand out or take back.  Ties go to the earlier entry.
    """
    total = sum(votes)
    if total <= 0:
        return [0] * len(votes)
    got = [min(int(v * seats / total + 0.5), m) for v, m in zip(votes, limits)]
    missing = seats - sum(got)
    if missing > 0:
        heap = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, got, limits)) if g < m and v > 0]
    else:
        heap = [(v / (2 * g - 1), -i) for i, (v, g) in enumerate(zip(votes, got)) if g]
    heapq.heapify(heap)
    step = 1 if missing > 0 else -1
    for _ in range(abs(missing)):
        if not heap:
            break
        i = abs(heapq.heappop(heap)[1])
        got[i] += step
        if step > 0 and got[i] < limits[i]:
            heapq.heappush(heap, (-votes[i] / (2 * got[i] + 1), i))
        elif step < 0 and got[i]:
            heapq.heappush(heap, (votes[i] / (2 * got[i] - 1), -i))
    return got


def repeating_weights(pattern: list[float]) -> Callable[[list[str | None]], list[float]]:
    """Weights for sources in code-point order, null last, repeating a pattern."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5,
                most_copies: int = 2, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "size") -> DataFrame:
    """Decide how many tokens the mix takes of each document.

    ``weigh`` gets the sources in code-point order, null last, and returns their
    weights.  The mix holds ``share`` times all tokens; no source or document
    is taken more than ``most_copies`` times.  All columns of ``docs`` stay, and
    ``source_size``, ``target`` (tokens, of the source) and ``taken`` are added.
    ``taken`` is a number of whole copies plus, for at most one document of a
    shard, a number of its first tokens.  Rows of equal id, repeated rows and null
    ids each count as documents; a null size is 0; an empty table stays empty.
    Columns that ``docs`` has by the three added names are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), id_col, size_col)
    rows = docs.withColumn("_size", size).withColumn("_draw", draw).withColumn("_fine", F.pmod("_draw", F.lit(SHARDS)))
    sums: dict[str | None, dict[int, int]] = {}
    for r in rows.groupBy(F.col(source_col).alias("s"), "_fine").agg(F.sum("_size").alias("n")).toLocalIterator():
        sums.setdefault(r.s, {})[r["_fine"]] = r.n

    sources = sorted(sums, key=lambda s: (s is None, s or ""))
    sizes = [sum(sums[s].values()) for s in sources]
    targets = share_out(weigh(sources), share * sum(sizes), [most_copies * n for n in sizes])
    shards = []
    for s, n in zip(sources, sizes):
        count = min(SHARDS, 1 << max(0, (n // SHARD_TOKENS).bit_length() - 1))
        tokens = [0] * count
        for fine, x in sums[s].items():
            tokens[fine % count] += x
        shards.append(tokens)
    blocks = [[max(1, round(x / BLOCK_TOKENS)) if x else 0 for x in tokens] for tokens in shards]
    # A source's votes are the blocks that would meet its target.
    votes = [t * sum(b) / n if n else 0.0 for t, b, n in zip(targets, blocks, sizes)]
    quotas = apportion(votes, round(sum(votes)), [most_copies * sum(b) for b in blocks])
    plan = []
    for s, n, target, tokens, b, quota in zip(sources, sizes, targets, shards, blocks, quotas):
        for k, (x, m, q) in enumerate(zip(tokens, b, apportion(b, quota, [most_copies * m for m in b]))):
            plan.append((s, k, len(tokens), n, float(target), q // m if m else 0, q % m * x // m if m else 0))
    schema = "_source string, _shard int, _shards int, source_size long, target double, _copies long, _first long"
    plan = docs.sparkSession.createDataFrame(plan, schema)

    counts = plan.where("_shard = 0").select("_source", "_shards")
    rows = rows.join(counts, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("_k", F.pmod("_fine", "_shards"))
    order = Window.partitionBy(source_col, "_k").orderBy(F.xxhash64(F.lit(seed + 1), "_draw"), "_draw", id_col, "_size")
    rows = rows.withColumn("_before", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
    plan = plan.drop("_shards")
    rows = rows.join(plan, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_k") == F.col("_shard")))
    part = F.greatest(F.lit(0), F.least("_size", F.col("_first") - F.col("_before")))
    taken = F.col("_copies") * F.col("_size") + part
    return rows.select(*docs.columns, "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, with the white space between words as it was."""
    start = F.regexp_replace(text, rf"\A{SPACE}+", "")
    return F.array_join(F.slice(F.split(start, rf"(?<={SPACE})(?=[^\x20\x09-\x0D])"), F.lit(1), n.cast("int")), "")


def mixed_rows(mixed: DataFrame, text_col: str = "text", size_col: str = "size") -> DataFrame:
    """One row for each copy the mix takes; a document taken in part ends after its last taken word."""
    whole = F.when(F.col(size_col) > 0, F.floor(F.col("taken") / F.col(size_col))).otherwise(0).cast("int")
    rest = (F.col("taken") - whole * F.col(size_col)).cast("int")
    cuts = F.concat(F.array_repeat(F.lit(None).cast("int"), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    out = mixed.withColumn("_cut", F.explode(cuts))
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(first_words(F.col(text_col), F.col("_cut")))
    return out.withColumn(text_col, text).drop("_cut")
