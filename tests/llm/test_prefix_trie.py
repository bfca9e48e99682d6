"""The prefix trie, against a plain version that walks every path. All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from aedes.llm.prefix_trie import digest_ends, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain(turns, conversations):
    talks = {c: [] for c in conversations if c is not None}
    for c, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    rows = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        kids = lambda p: [x for x in members if len(x) == len(p) + 1 and x[:-1] == p]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows[convs[0], len(path)] = (parent, len(convs), len(kids(path)), sum(not kids(p) for p in below), saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def run(spark, turns, conversations):
    df = spark.createDataFrame([(*t, "x", "x") for t in turns], SCHEMA)
    trie, ends = prefix_trie(df, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    rows = trie.join(digest_ends(ends), ["conv_id", "depth"], "left").collect()
    empty = hashlib.sha256(b"").hexdigest()
    found = {(r[0], r[1]): (*tuple(r)[2:-1], r["ends_sha256"] or empty) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_a_plain_version_on_random_conversations(spark):
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "", "é"])) for c in range(60) for t in range(rng.randrange(6))]
    turns += [(c, t, "user", "same") for c in range(100, 130) for t in range(3)]  # many copies of one conversation
    conversations = [*range(60), *range(100, 130), 5]
    assert run(spark, turns, conversations) == plain(turns, conversations)


def test_long_chain_with_branches(spark):
    turns = [(1, t, "user", f"t{t}") for t in range(70)] + [(2, t, "user", f"t{t}") for t in range(50)] + [(3, 0, "user", "t0"), (3, 1, "user", "off")]
    assert run(spark, turns, [1, 2, 3]) == plain(turns, [1, 2, 3])


def test_nulls_ties_and_empty_tables(spark):
    turns = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 3, "", ""), (2, 4, "user", "a"), (2, 4, "user", "a"), (None, 1, "user", "a"), (-7, 1, "", None)]
    conversations = [1, 2, -7, 9, None]
    assert run(spark, turns, conversations) == plain(turns, conversations)
    assert run(spark, [], [4, 5]) == plain([], [4, 5])
    assert run(spark, [], []) == {}
