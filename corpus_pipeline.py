"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that
the stage before it kept; ``base_dir`` holds the labels and the benchmark.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aedes.llm.decontamination import mark_benchmark_passages
from aedes.llm.mixing import mix_sources, mixed_rows, repeating_weights
from aedes.llm.near_duplicates import near_duplicates
from aedes.llm.quality import judge_quality, measure_quality
from aedes.llm.queries import END_ID, SOURCE_WEIGHTS, table
from aedes.llm.text import n_words, scratch_path, stored
from aedes.llm.token_output import read_token_files, write_token_files


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or exceed a cutoff proved safe by the labels."""
    measured = measure_quality(docs)
    return judge_quality(measured, table(spark, base_dir, "labels")).where("kept").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every group of near-identical texts."""
    return near_duplicates(docs).where(F.col("row") == F.col("group")).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    marked = mark_benchmark_passages(docs, table(spark, base_dir, "benchmark"))
    return marked.where(F.size("hit_spans") == 0).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that the sources meet their target weights."""
    # Columns of the documents that the mix would replace step aside.
    aside = {c: f"_own_{c}" for c in ("size", "source_size", "target", "taken") if c in docs.columns}
    sized = docs.withColumnsRenamed(aside).withColumn("size", n_words(F.col("text")))
    rows = mixed_rows(mix_sources(sized, repeating_weights(SOURCE_WEIGHTS)))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.drop(*aside).withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)


def token_output(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's place and size in them."""
    path = scratch_path(spark, "corpus")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``, storing what each returns."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
