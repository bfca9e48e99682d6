"""Format conversations as training texts with a loss mask, using Spark expressions only.

A message is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Adjacent turns of
one role become one message whose texts are joined by ``<|im_part|>``.  Inside
roles and texts a backslash is put between ``<`` and ``|``, so no text can
forge a mark, and ``read_conversations`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"), -1)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` text and ``loss_spans``, code points from start to end.

    Turns are ordered by ``turn`` (null first), then role and text; a null role
    or text is empty; repeated rows are repeated turns; other columns are
    ignored.  The mask covers each text of ``trained_role`` and none of the
    marks.  A null ``conv_id`` is a conversation of its own.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        joins = (i > 0) & (F.get("turns", i - 1)["role"] == t["role"])
        head = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escape(t["role"]), F.lit(BODY))
        return F.struct(F.when(joins, F.lit(PART)).otherwise(head).alias("mark"), escape(t["text"]).alias("text"),
                        (t["role"] == trained_role).alias("loss"))

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["mark"])
        end = start + F.length(p["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(p["loss"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    pieces = talks.select("conv_id", F.transform("turns", piece).alias("pieces"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END))
    return pieces.select("conv_id", text.alias("formatted"), F.aggregate("pieces", none, place)["spans"].alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns (role and text) and the texts under the loss mask, read from the formatted texts."""
    messages = _split(F.col("formatted"), END)

    def parts(message: Column) -> Column:
        role = unescape(F.substring_index(F.substring(message, F.lit(len(START) + 1), F.length(message)), BODY, 1))
        body = F.element_at(_split(message, BODY), 2)
        return F.transform(_split(body, PART), lambda p: F.struct(role.alias("role"), unescape(p).alias("text")))

    turns = F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), parts))
    under = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return formatted.withColumns({"turns": turns, "loss_texts": under})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of what can be read back from formatted conversations, to compare them with their source."""
    back = read_conversations(formatted)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
