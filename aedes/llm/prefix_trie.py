"""The trie of shared conversation beginnings, with totals rolled up over its subtrees.

A node is a distinct sequence of first turns.  It is named by the smallest
conversation that starts with it and its depth, so every conversation is a path
of names from the root.

Totals over subtrees come from a centroid decomposition.  Every component of
the tree gives up its centroid, the node whose removal leaves parts of at most
half the weight.  What the component holds below the centroid is summed once
and added to the nodes from the centroid up to the component's top.  The parts
are the next round's components.  Long conversations thus take as many rounds
as the logarithm of their length, and no step pairs nodes with all ancestors.

Components are kept as stretches of conversation paths, in arrays.  A node
knows the weight below it, so the nodes with over half of a component's weight
are exactly those from its top down to its centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aedes.llm.text import stored

NODE = ["conv_id", "depth"]
ID_BLOCK = 1024


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every beginning of every conversation, the empty one included.

    A beginning's 128-bit key combines the hashes of its turns with their positions.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").alias("at"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("at").asc_nulls_first(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("depth", F.row_number().over(in_order))
    turn_hash = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    keyed = placed.select(
        "conv_id", "depth", *[F.bit_xor(h).over(so_far).alias(f"k{i}") for i, h in enumerate(turn_hash)],
        F.char_length("text").cast("long").alias("chars"), F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("length"))
    lengths = keyed.where("depth = 1").select("conv_id", "length")
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), zero.alias("k0"), zero.alias("k1"), zero.alias("chars"), F.coalesce("length", zero).alias("length"))
    return keyed.unionByName(roots)


def _paths(named: DataFrame) -> DataFrame:
    """The path of node names of each conversation that is the smallest to end at its last node.

    Together these paths hold every node, at its own name's conversation.
    """
    step = F.struct("depth", "node", "weight", "leaves", "saved")
    paths = named.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return paths.where(F.element_at("steps", -1)["node"] == F.col("conv_id")).select(
        "conv_id", F.lit(0).alias("top_depth"), F.col("steps.node").alias("nodes"), F.col("steps.weight").alias("weights"),
        F.transform("steps", lambda s: F.struct(F.when(s["node"] == F.col("conv_id"), s["leaves"]).otherwise(0).alias("leaves"),
                                                F.when(s["node"] == F.col("conv_id"), s["saved"]).otherwise(0).alias("saved"))).alias("own"))


def _over_half(weight: Column) -> Column:
    return weight * 2 > F.col("weights")[0]


def _cut(stretches: DataFrame) -> DataFrame:
    """Add each component's centroid to its stretches: ``n_over`` nodes from the top down to ``centroid``, and its weight."""
    stretches = stretches.withColumn("top", F.col("nodes")[0]).withColumn("heavy", F.size(F.filter("weights", _over_half)))
    last = F.struct(F.col("heavy").alias("n_over"), F.get("nodes", F.col("heavy") - 1).alias("centroid"), F.get("weights", F.col("heavy") - 1).alias("weight"))
    # The third key makes Spark deal both sides of the join anew, so that it can split a component that holds most stretches.
    component = ["top", "top_depth", F.col("top") % 2]
    found = stretches.groupBy("top", "top_depth").agg(F.max(last).alias("c")).select(*component[:2], component[2].alias("parity"), "c.*")
    return stretches.withColumn("parity", component[2]).join(found, ["top", "top_depth", "parity"]).drop("parity")


def _through() -> Column:
    """Whether a stretch runs through its component's centroid."""
    return F.coalesce(F.get("nodes", F.col("n_over") - 1) == F.col("centroid"), F.lit(False))


def _parts(cut: DataFrame) -> DataFrame:
    """The stretches that remain without the centroids: above them and beside them, and below them."""
    n = F.col("n_over")
    lighter = F.transform("weights", lambda w: F.when(_over_half(w), w - F.col("weight")).otherwise(w))
    keep = F.when(_through(), n - 1).otherwise(F.size("nodes"))
    upper = F.struct(F.col("top_depth"), F.slice("nodes", 1, keep).alias("nodes"), F.slice(lighter, 1, keep).alias("weights"), F.slice("own", 1, keep).alias("own"))
    rest = F.when(_through(), F.size("nodes") - n).otherwise(0)
    lower = F.struct((F.col("top_depth") + n).alias("top_depth"), *[F.slice(c, n + 1, rest).alias(c) for c in ("nodes", "weights", "own")])
    parts = cut.select("conv_id", F.explode(F.array(upper, lower)).alias("p")).select("conv_id", "p.*")
    # A stretch without a node of its own repeats others; its last node is the first to be its own.
    return parts.where(F.get("nodes", F.size("nodes") - 1) == F.col("conv_id"))


def _additions(cuts: DataFrame) -> DataFrame:
    """What each centroid's subtree adds to the nodes from the centroid up to its component's top."""
    below = lambda c: F.aggregate(F.slice(f"own.{c}", F.col("n_over"), F.size("own")), F.lit(0).cast("long"), lambda t, x: t + x)
    under = cuts.where(_through()).select("top", "top_depth", "n_over", "centroid", "conv_id", "nodes", below("leaves").alias("leaves"), below("saved").alias("saved"))
    totals = under.groupBy("top", "top_depth", "n_over", "centroid").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    # The conversation that names the centroid runs through all nodes above it.
    climbs = under.where(F.col("conv_id") == F.col("centroid")).select("top", "top_depth", "n_over", "centroid", F.slice("nodes", 1, F.col("n_over")).alias("nodes"))
    both = totals.join(climbs, ["top", "top_depth", "n_over", "centroid"])
    return both.select(F.posexplode("nodes").alias("i", "node"), "top_depth", "leaves", "saved").select(
        F.col("node").alias("conv_id"), (F.col("top_depth") + F.col("i")).alias("depth"), "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns``, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    lists every ``conv_id`` once or more, those without turns included.  Turns
    are ordered by ``turn``, nulls first, then by role and text; a null role or
    text is empty; repeated rows are turns of their own.

    Nodes: ``conv_id`` (the smallest conversation that starts with it),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (conversations
    that start with it), ``n_children``, ``n_leaves`` (childless nodes in its
    subtree) and ``saved_tokens``: the characters that its subtree would repeat
    if every conversation were stored whole.  Ends: ``conv_id``, ``depth`` and
    ``member``, a conversation that ends there.  No conversations give no nodes.
    """
    rows = stored(_prefixes(turns.where(F.col("conv_id").isNotNull()), conversations.where(F.col("conv_id").isNotNull())), "prefixes")
    n = F.count(F.lit(1))
    nodes = stored(rows.groupBy("depth", "k0", "k1").agg(
        F.min("conv_id").alias("node"), n.alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        (F.max("length") == F.col("depth")).cast("long").alias("leaves"), ((n - 1) * F.max("chars")).alias("saved")), "trie-nodes")
    named = stored(rows.join(nodes, ["depth", "k0", "k1"]).select("conv_id", "depth", "length", "node", "weight", "leaves", "saved"), "named-prefixes")

    stretches = paths = stored(_paths(named), "paths")
    cuts = None
    while not stretches.isEmpty():
        cut = stored(_cut(stretches), "cuts")
        cuts = cut if cuts is None else cuts.unionByName(cut)
        stretches = _parts(cut)
    zero = F.lit(0).cast("long")
    # Each node's parent stands before it on the path of the conversation that names it.
    edges = paths.select("conv_id", F.posexplode("nodes").alias("depth", "node"), "nodes").where(F.col("node") == F.col("conv_id"))
    edges = edges.select("conv_id", "depth", F.get("nodes", F.col("depth") - 1).alias("parent_conv_id"))
    none = F.lit(None).cast("long")
    facts = edges.select(*NODE, "parent_conv_id", none.alias("n_convs"), zero.alias("children"), zero.alias("leaves"), zero.alias("saved"))
    facts = facts.unionByName(nodes.select(F.col("node").alias("conv_id"), "depth", none.alias("parent_conv_id"), "n_convs", zero.alias("children"), zero.alias("leaves"), zero.alias("saved")))
    children = edges.where("depth > 0").select(F.col("parent_conv_id").alias("conv_id"), F.col("depth") - 1, none, none, F.lit(1).cast("long"), zero, zero)
    facts = facts.union(children)
    if cuts is not None:
        facts = facts.union(_additions(cuts).select(*NODE, none, none, zero, "leaves", "saved"))
    trie = facts.groupBy(*NODE).agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = named.where("depth = length").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return trie, ends


def _sha256_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the comma-joined blocks of each node; a node's rows follow each other, perhaps over several batches."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*node, digest.hexdigest()), schema.types)], schema=schema)


def digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node at which conversations end, to compare tries between runs.

    It covers their decimal ids, ascending and joined by commas.  Ids are first
    joined in blocks, so that a node at which many conversations end brings few
    rows to one task, which never holds more than one batch of them.
    """
    block = F.floor(F.col("member") / ID_BLOCK)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy(*NODE, block.alias("block")).agg(ids.alias("ids"))
    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return dealt.mapInArrow(_sha256_of_groups, "conv_id long, depth int, ends_sha256 string")
