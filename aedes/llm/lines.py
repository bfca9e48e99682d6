"""Drop lines that recur across documents, such as menus, notices and licence text.

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted; and each document is put together again, by position, from the
lines it keeps.  Only hashes, ids and positions are shuffled for the counting.
Texts move once, to meet the positions they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aedes.llm.text import stored

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends, in lower case (ASCII letters only)."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line that is long enough to count: its 128-bit hash, its document and its position."""
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "version", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Documents (``doc_id``, ``text``) without the lines that stand in ``min_docs`` documents or more.

    A repeated line stays, however often it stands there, in the document with
    the smallest ``doc_id`` that holds it.  Lines whose key (see ``line_key``)
    is shorter than ``min_chars`` characters always stay.  Returns ``doc_id``,
    ``text`` (the kept lines), ``n_lines`` (before dropping) and ``n_dropped``.
    Other columns are neither read nor returned, so their names do not matter.

    A null or empty text is one empty line.  A line that only one document
    repeats is not dropped.  Rows that share a ``doc_id`` count as one document
    and each come back; a row without ``doc_id`` keeps all lines and does not
    count.  An empty table gives an empty table.
    """
    # Rows that share an id may differ in text; the version tells their positions apart.
    docs = docs.select("doc_id", "text").withColumn("version", F.xxhash64("text"))
    lines = stored(_hashed_lines(docs, min_chars), "lines")
    counts = lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc"))
    # Written, so that Spark deals both sides of the join anew and can split a line that millions of documents share.
    repeated = stored(counts.where(F.col("n_docs") >= min_docs).drop("n_docs"), "repeated-lines")
    lost = lines.join(repeated, ["h1", "h2"]).where(F.col("doc_id") != F.col("first_doc"))
    lost = lost.groupBy("doc_id", "version").agg(F.collect_set("pos").alias("lost"))
    both = docs.join(lost, ["doc_id", "version"], "left").withColumn("lines", _lines(F.col("text")))
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.transform(F.array_except(positions, F.col("lost")), lambda p: F.get("lines", p))
    return both.select(
        "doc_id",
        F.when(F.col("lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(left, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )
