"""Language identification with n-gram filters that answer for all languages at once.

A bit-sliced Bloom filter has one integer per slot with a bit for each
language.  ANDing the slots of an n-gram gives the languages that use it.  A
text's language is the one with most n-grams, after taking off those that the
filter reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aedes.llm.text import byte_classes, mix, slices, text_bytes

TRAINING_ROWS = 4000      # texts per language the filters are built from, drawn by a hash of the text
GRAMS_PER_LANGUAGE = 30_000
SLOT_BITS, SLOTS_PER_GRAM = 20, 3
UNKNOWN = "und"
# Letters of all alphabets: ASCII letters in lower case and every byte beyond ASCII.
LETTERS = byte_classes([*range(65, 91), *range(97, 123), *range(128, 256)], fold_case=True)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes of each row as one integer, and where each row's runs begin; blanks pad a row."""
    data, rows = text_bytes(column)
    n = len(rows) - 1
    padded = np.full(len(data) + 3 * n + 1, 32, np.uint32)
    folded = LETTERS[data]
    folded[folded == 0] = 32
    where = np.arange(len(data)) + np.repeat(np.arange(n), np.diff(rows)) * 3 + 1
    padded[where] = folded
    runs = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    return runs, rows + 3 * np.arange(n + 1)


def slots(runs: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each n-gram in the filter, cut from one hash."""
    h = mix(runs.astype(np.uint64) + np.uint64(1))
    for k in range(SLOTS_PER_GRAM):
        yield ((h >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        languages = np.array(batch.column("lang").to_pylist(), object)
        for language in set(languages):
            runs, rows = grams(batch.column("text").filter(pa.array(languages == language)))
            gram, n = np.unique(runs[: rows[-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n.astype(np.int64))],
                                             ["lang", "gram", "n"])


def learn_filters(examples: DataFrame) -> tuple[list[str], list[np.ndarray], np.ndarray]:
    """Languages, filter slots (one array for each 64 languages) and each language's chance of a false answer.

    ``examples`` has ``text`` and ``lang``; rows without either are ignored.  A
    language contains its most frequent n-grams, unless another uses them over
    four times as often.
    """
    examples = examples.where("text is not null and lang is not null").select("text", "lang")
    sizes = examples.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = examples.join(F.broadcast(sizes), "lang").where(draw * F.col("_rows") < TRAINING_ROWS).drop("_rows")
    counts = sample.mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    counts = counts.withColumn("share", share).withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("share"), "gram"))
    kept = counts.where("4 * share >= most").withColumn("rank", rank).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
    kept = kept.select("lang", "gram").toArrow()
    names = np.array(kept["lang"].to_pylist(), object)
    languages = sorted(set(names))
    planes = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(-(-len(languages) // 64))]
    runs, chance = kept["gram"].to_numpy(), np.zeros(len(languages))
    for i, language in enumerate(languages):
        bit = np.uint64(1 << i % 64)
        for slot in slots(runs[names == language]):
            planes[i // 64][slot] |= bit
        chance[i] = np.mean((planes[i // 64] & bit) != 0) ** SLOTS_PER_GRAM
    return languages, planes, chance


def identify_languages(docs: DataFrame, examples: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the share of the best language in all answers, 0 to 1) to every row.

    Null texts and texts without a letter are ``und`` with score 0, as is all
    text when there are no examples.  Text in which no known n-gram occurs gets
    the first language and score 0.  ``keep`` names the columns to return.
    """
    languages, planes, chance = learn_filters(examples)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    if not languages:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast((planes, chance))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, chance = model.value
        for batch in slices(batches, "_text"):
            runs, rows = grams(batch.column("_text"))
            hits = np.empty((len(chance), batch.num_rows))
            places = list(slots(runs))
            for p, plane in enumerate(planes):
                answer = plane[places[0]]
                for place in places[1:]:
                    answer &= plane[place]
                for i in range(p * 64, min(len(chance), p * 64 + 64)):
                    hits[i] = np.add.reduceat((answer >> np.uint64(i % 64)).astype(np.uint8) & 1, rows[:-1], dtype=np.int64)
            true = np.maximum(0, (hits - np.diff(rows) * chance[:, None]) / (1 - chance[:, None]))
            best, total = true.argmax(0), true.sum(0)
            score = true.max(0) / np.where(total > 0, total, 1)
            known = batch.column("_letters").to_numpy(zero_copy_only=False)
            names = [languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(names), pa.array(np.where(known, score, 0.0))],
                                             [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, F.col(text_col).alias("_text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = rows.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)
