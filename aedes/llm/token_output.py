"""Token-id files: texts encoded with a public tokenizer and stored as range-coded blocks.

The file format is a Parquet folder with one row per block.  A block holds the
ids of whole documents, coded from an empty model, so any block can be read
alone:

======== ============ =====================================================
part     int          writer task; parts follow the order of document ids
seq      int          block within the part
start    bigint       ids of the part before this block
doc_id   array<bigint> documents of the block, in order
n_tokens array<int>   ids of each document, end id included
ids      binary       the coded ids (``range_coder``)
crc32    bigint       checksum of the ids as little-endian unsigned 32-bit integers
======== ============ =====================================================

Null and empty texts hold only the end id.  Null document ids come first;
repeated rows are all written.  An empty table gives no block.  Other columns
are ignored.
"""

from __future__ import annotations

import re
import sys
import types
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aedes.llm.range_coder import decode, encode
from aedes.llm.text import slices

BLOCK_IDS = 1 << 20
KNOWN_WORDS = 400_000
BLOCK_SCHEMA = ("part int, seq int, start bigint, doc_id array<bigint>, n_tokens array<int>, ids binary, "
                "crc32 bigint, vocabulary int")


class TextEncoder:
    """Encodes whole texts with a tokenizer, remembering the ids of words already seen.

    Byte-level tokenizers never join text across a single space between two
    other characters, so such a text is the sum of its words.  Texts where white
    space meets white space are encoded in one piece.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_words = "ByteLevel" in type(self.tokenizer.pre_tokenizer).__name__
        self.known = KnownWords(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        out = []
        for text in texts:
            first, *words = text.split(" ")
            if self.by_words and first and not first[-1].isspace() and "<|" not in first:
                try:
                    out.append(self.known.encode(first) + b"".join(map(self.known.__getitem__, words)))
                    continue
                except TypeError:  # a word that cannot be encoded alone
                    pass
            out.append(self.known.encode(text))
        return out

    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size(with_added_tokens=True)


class KnownWords(dict):
    """Ids of words that follow a space; None for those next to more white space or with a control string."""

    # Letters of Latin alphabets, then other marks but the apostrophe: the tokenizer always splits between them.
    PARTS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
    # Byte-level vocabularies write these bytes as the same character and number the others from 256.
    SAME = [*range(33, 127), *range(161, 173), *range(174, 256)]

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        others = (b for b in range(256) if b not in self.SAME)
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        self.marks = {"": b""}
        self.after_break: dict[str, bytes] = {}
        self.line_break = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _ids(self, part: str) -> bytes:
        letters = part if part[1:].isascii() else part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _across_lines(self, word: str) -> bytes | None:
        """Ids of words joined by single line breaks, which the tokenizer always splits at; None for others."""
        first, *others = word.split("\n")
        ids = self[first]
        for other in others:
            if ids is None or not other or other[0].isspace() or other[-1].isspace():
                return None
            found = self.after_break.get(other)
            if found is None:
                found = self._ids(other) if other.isascii() and other.isalpha() else self.encode(other)
                if len(self.after_break) < KNOWN_WORDS:
                    self.after_break[other] = found
            ids += self.line_break + found
        return ids

    def __missing__(self, word: str) -> bytes | None:
        if "\n" in word and "<|" not in word:
            return self._across_lines(word)
        parts = self.PARTS.fullmatch(word)
        if parts:
            stem, marks = parts.groups()
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks)
            if marks:
                return self[stem] + self.marks[marks]
            ids = self._ids("Ġ" + stem if stem.isascii() else " " + stem)
        elif not word or word[0].isspace() or word[-1].isspace() or "<|" in word:
            ids = None
        else:
            ids = self.encode(" " + word)
        if len(self) < KNOWN_WORDS:  # frequent words come early; later ones are encoded each time
            self[word] = ids
        return ids


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, with the words it already knows from earlier tasks of this worker.

    Code reaches workers by value and anew with every task, so encoders are kept
    in a module of their own, which lives as long as the worker.
    """
    kept = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders"))
    if path not in vars(kept):
        setattr(kept, path, TextEncoder(path))
    return getattr(kept, path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the blocks in ascending order of ``id_col`` to ``path``.

    ``tokenizer`` is a ``tokenizers`` JSON file, sent to the executors once.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(SparkFiles.get(name))
        vocabulary = max(encoder.vocabulary(), end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        part, seq, start = TaskContext.get().partitionId(), 0, 0
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            data = b"".join(texts)
            row = {"part": part, "seq": seq, "start": start, "doc_id": list(ids), "n_tokens": [len(t) // 4 for t in texts],
                   "ids": encode(np.frombuffer(data, "<u4"), vocabulary), "crc32": zlib.crc32(data), "vocabulary": vocabulary}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in slices(batches, "text", 1_000_000):
            found = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc, text in zip(batch.column("id").to_pylist(), found):
                ids.append(doc)
                texts.append(text + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    seq, start = seq + 1, start + size
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    arrow = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("start", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                       ("n_tokens", pa.list_(pa.int32())), ("ids", pa.binary()), ("crc32", pa.int64()), ("vocabulary", pa.int32())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.length("text"), F.xxhash64("text"))
    rows.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A block whose checksum
    does not match its ids stops the read.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writer task, so a window over all of them stays small.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = stored.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sizes = np.array(row["n_tokens"], np.int64)
                ids = decode(row["ids"], int(sizes.sum()), row["vocabulary"]).astype("<u4")
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"block {row['seq']} of part {row['part']} is damaged")
                ends = np.cumsum(sizes)
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_id"], pa.int64()), pa.array(row["start"] + ends - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()), data.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
