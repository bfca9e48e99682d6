"""Vectorised word access for Arrow text columns, and small Spark helpers shared by the operators.

Texts are handled as UTF-8 bytes in NumPy: one pass finds every word of a
slice of rows and gives it a 64-bit hash, with no Python work per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aedes.session import ensure_checkpoint_dir

# Words as runs of anything but ASCII white space, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def byte_classes(word_bytes: Iterator[int], fold_case: bool = False) -> np.ndarray:
    """A table from byte to folded byte, 0 for bytes that separate words."""
    table = np.zeros(256, np.uint8)
    for b in word_bytes:
        table[b] = b + 32 if fold_case and 65 <= b <= 90 else b
    return table


SPACED_WORDS = byte_classes(b for b in range(1, 256) if b != 32 and not 9 <= b <= 13)
SPACED_WORDS[0] = 1  # a NUL character belongs to words; it shares the class of byte 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """Every word of a column's rows: 64-bit hashes, byte spans and where each row's words begin."""

    def __init__(self, column: pa.Array, classes: np.ndarray = SPACED_WORDS) -> None:
        self.data, rows = text_bytes(column)
        folded = classes[self.data]
        inside = np.zeros(len(folded) + 1, bool)
        inside[:-1] = folded != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at_row = rows[:-1][rows[:-1] < len(folded)]
        begins[at_row] = inside[at_row]  # a word never crosses from one row to the next
        self.starts = np.flatnonzero(begins)
        closes = np.zeros(len(folded) + 1, bool)
        closes[1:] = inside[:-1] & (~inside[1:] | begins[1:])
        self.ends = np.flatnonzero(closes)
        self.rows = np.searchsorted(self.starts, rows)
        self.hashes = self._hash(folded)

    def _hash(self, folded: np.ndarray) -> np.ndarray:
        """Polynomial hashes modulo 2**64 from one running sum; a word's place in the slice cancels out."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        base = 0x9E3779B97F4A7C15
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        powers = np.full(len(folded) + 1, base, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(letters[folded] * powers[:-1], out=sums[1:])
        span = sums[self.ends] - sums[self.starts]
        back = np.full(len(folded) + 1, pow(base, -1, 1 << 64), np.uint64)
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        return mix(span * back[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``max_bytes`` of text (a longer text comes alone), to bound memory."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def n_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the checkpoint folder that driver and executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back, so later stages never repeat its work."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
