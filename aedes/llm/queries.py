"""Jobs of ``(spark, base_dir)`` that apply the training-data operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aedes.llm.centroids import centroid_clusters
from aedes.llm.decontamination import mark_benchmark_passages
from aedes.llm.identifiers import KINDS, find_identifiers, write_spans
from aedes.llm.language import identify_languages
from aedes.llm.lines import drop_repeated_lines
from aedes.llm.mixing import mix_sources, repeating_weights
from aedes.llm.near_duplicates import near_duplicates
from aedes.llm.quality import judge_quality, measure_quality
from aedes.llm.sharding import balanced_shards
from aedes.llm.text import n_words, scratch_path, stored
from aedes.llm.token_output import read_token_files, write_token_files

END_ID = 2
SOURCE_WEIGHTS = [5, 2, 1]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def encode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place, size and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, base_dir, "documents"), path, tokenizer, END_ID)
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes, by source weight."""
    docs = table(spark, base_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    mixed = mix_sources(stored(docs, "sizes"), repeating_weights(SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def filter_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure every document and reject those that fail the base rules or a cutoff proved safe by the labels."""
    docs = table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = measure_quality(docs, keep=["doc_id", "lang"])
    judged = judge_quality(measured, table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts, with equal texts in the same shard where they fit."""
    text = F.col("text")
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.coalesce(F.md5(text.cast("binary")), F.lit("")).alias("link"))
    placed = balanced_shards(docs, 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def extract_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal identifiers in every document, by fixed patterns and by learned contexts."""
    found = find_identifiers(table(spark, base_dir, "documents").select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("fixed_spans", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    every = F.sort_array(F.concat("fixed_spans", "learned_spans"))
    return found.select("doc_id", *counts, F.sha2(write_spans(F.col("fixed_spans")), 256).alias("base_sha256"), write_spans(every).alias("spans"))


def join_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-identical texts each document belongs to, and how many documents it is linked to."""
    found = stored(near_duplicates(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text"), "groups")
    least = found.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return found.join(least, "group").select("doc_id", "class_id", F.col("links").alias("n_links"))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language from filters learned on four fifths of the labelled documents."""
    docs = table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark, in windows of ten words."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = mark_benchmark_passages(docs, table(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.sort_array(F.transform("hit_items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def dedupe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop lines that several documents share, and digest what each document keeps."""
    kept = drop_repeated_lines(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids, and digest each vector's centroid."""
    found = centroid_clusters(table(spark, base_dir, "embeddings"))
    digits = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.withColumn("centroid_sha256", F.sha2(digits.cast("binary"), 256)).drop("centroid")
