"""Find personal identifiers by fixed patterns and by contexts learned from them.

The fixed patterns find emails, IP addresses, card and phone numbers.  These
seeds show which words tend to stand before an identifier.  Words and
identifiers form a graph: a word is trusted as far as it is followed by known
identifiers, an identifier as far as the best word before one of its mentions.
After a few rounds, whatever looks like an identifier but fails the fixed
patterns is reported where a trusted word stands before it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aedes.llm.text import Words, slices, stored

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
FILTER_BITS = 23

# A digit run is entered only at its start, and never given back: the matches are the same, in linear time.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may be an identifier in another notation, where a trusted word announces it.
LOOSE = {
    "email": re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}(?: ?[\[(](?:at|AT)[\])] ?|@)[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]{1,63}){0,8}"),
    # Dots in brackets, or an IPv6 address.
    "ip": re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9]{1,3}(?: ?[\[(](?:\.|dot|DOT)[\])] ?[0-9]{1,3}){3}|(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                     r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"),
    # More digits than a phone number has, some perhaps masked; 14 or 15 count as a phone number.
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ ./_-]{0,3}[0-9*xX]){15,18}(?![0-9A-Za-z*])"),
    "phone": re.compile(r"(?<![0-9A-Za-z])\(?[0-9][0-9() .-]{5,22}[0-9](?![0-9A-Za-z])"),
}


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every match of the fixed patterns, in that order."""
    found, last = [], 0
    for m in EMAIL_HOST.finditer(text):
        # The name before an @ reaches back to the last other character, or the last email.
        at = m.start()
        start = at
        while start > last and (name := EMAIL_NAME.search(text, max(last, start - 64), start)):
            whole = name.start() == max(last, start - 64)
            start = name.start()
            if not whole:
                break
        if start < at:
            found.append((start, 0, m.end()))
            last = m.end()
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (p.lstrip("0") or "0" for p in m.group().split("."))):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(m.group().count, "0123456789")) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def loose_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Matches of the loose patterns that touch no fixed one."""
    taken = sorted((a, b) for a, _, b in fixed)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    found = []
    for kind, pattern in LOOSE.items():
        if kind == "email" and "@" not in text and "at]" not in text.lower() and "at)" not in text.lower():
            continue
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    free, last = [], 0
    for a, kind, b in sorted(found):
        before = bisect_left(starts, b)
        if a >= last and not (before and reach[before - 1] > a):
            free.append((a, kind, b))
            last = b
    return free


def word_before(text: str, at: int) -> str:
    """The word that ends before ``at``, looking back over at most 64 characters."""
    words = text[max(0, at - 64) : at].split()
    return words[-1] if words else ""


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            fixed = fixed_spans(text)
            loose = loose_spans(text, fixed)
            every = [(*s, True) for s in fixed] + [(*s, False) for s in loose]
            before = Words(pa.array([word_before(text, s[0]) for s in every], pa.string())) if every else None
            rows.append([{
                "start": a, "kind": kind, "end": b, "fixed": known,
                "word": int(before.hashes[before.rows[i]].astype(np.int64)) if before.rows[i] < before.rows[i + 1] else None,
                "value": re.sub(r"[^a-z0-9]", "", text[a:b].lower()),
            } for i, (a, kind, b, known) in enumerate(every)])
        columns = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.arange(row, row + len(rows))), pa.array(rows, schema.field("mentions").type)], schema=schema)
        row += len(rows)


def count_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """How often each word hash in ``words`` occurs in all texts.

    Tasks count only words in a fixed-size filter of those asked for, so the
    filter's size never grows; what passes it by chance leaves at the join.
    """
    spark = docs.sparkSession
    bits = np.zeros(1 << FILTER_BITS, bool)
    slots = words.select(F.pmod("word", F.lit(1 << FILTER_BITS)).cast("int").alias("s")).distinct()
    packed = slots.groupBy(F.floor(F.col("s") / 4096).alias("page")).agg(F.bitmap_construct_agg((F.col("s") % 4096).cast("long")).alias("b"))
    for r in packed.toLocalIterator():
        bits[r.page * 4096 : (r.page + 1) * 4096] = np.unpackbits(np.frombuffer(r.b, np.uint8), bitorder="little")[:4096]
    wanted = spark.sparkContext.broadcast(np.packbits(bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in slices(batches, "text"):
            found = Words(batch.column("text")).hashes
            found = found[bits[(found & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)]]
            word, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    counted = docs.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("total"))
    return counted.join(words, "word", "left_semi")


def trusted_words(mentions: DataFrame, totals: DataFrame, trust: float, support: int, rounds: int) -> DataFrame:
    """Score the graph of words and identifiers; return the pairs of ``word`` and ``kind`` that reach ``trust``."""
    # Mentions are counted per word and identifier first, so a frequent word is a few rows in each task.
    edges = mentions.where("word is not null").groupBy("word", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("fixed").alias("fixed")).join(totals, "word")
    edges = stored(edges.withColumn("score", F.col("fixed").cast("double")), "identifiers")
    known = None
    for _ in range(rounds):
        words = edges.groupBy("word", "kind").agg(
            (F.sum(F.col("n") * F.col("score")) / F.first("total")).alias("trust"),
            F.count_if(F.col("score") > 0).alias("values")).where((F.col("trust") >= trust) & (F.col("values") >= support))
        known = stored(words.select("word", "kind", "trust"), "identifiers")
        if known.isEmpty():
            break
        values = edges.join(known, ["word", "kind"]).groupBy("kind", "value").agg(F.max("trust").alias("found"))
        edges = edges.join(values, ["kind", "value"], "left").withColumn("score", F.greatest("score", F.coalesce("found", F.lit(0.0)))).drop("found")
        edges = stored(edges, "identifiers")
    return known


def find_identifiers(docs: DataFrame, text_col: str = "text", trust: float = 0.5, support: int = 5, rounds: int = ROUNDS) -> DataFrame:
    """Add ``fixed_spans`` and ``learned_spans`` to every row, in place of the text column.

    A span is ``start``, ``kind`` and ``end`` in code points.  A word is trusted for a
    kind if at least a share ``trust`` of all its occurrences stand before
    identifiers of that kind, of which there are at least ``support`` different
    ones.  Null and empty texts have no spans; repeated rows are searched alike.
    """
    keep = [c for c in docs.columns if c != text_col and c not in ("fixed_spans", "learned_spans")]
    rows = docs.select(*keep, F.col(text_col).alias("text"))
    mention = "struct<start:int,kind:int,end:int,fixed:boolean,word:bigint,value:string>"
    schema = rows.select(*keep, F.lit(0).cast("long").alias("_row"), F.lit(None).cast(f"array<{mention}>").alias("mentions")).schema
    arrow = to_arrow_schema(schema)
    scanned = stored(rows.mapInArrow(lambda batches: _scan(batches, arrow), schema), "identifiers")
    mentions = scanned.select("_row", F.explode("mentions").alias("m")).select("_row", "m.*")

    # Words before few different mentions, fixed or loose, lack the support to be trusted in any round.
    asked = mentions.where("word is not null").groupBy("word").agg(F.approx_count_distinct("value").alias("n")).where(F.col("n") > support // 2)
    totals = stored(count_words(rows.select("text"), stored(asked.select("word"), "identifiers")), "identifiers")
    words = trusted_words(mentions, totals, trust, support, rounds)
    learned = mentions.where("not fixed").join(words, ["word", "kind"]).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("learned_spans"))
    span = lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return scanned.join(learned, "_row", "left").select(
        *keep, F.transform(F.filter("mentions", lambda m: m["fixed"]), span).alias("fixed_spans"), F.coalesce("learned_spans", none).alias("learned_spans"))


def write_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
