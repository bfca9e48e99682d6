"""Documents whose columns have the names that the operators add or use themselves."""

from pyspark.sql import functions as F

import corpus_pipeline
from aedes.llm import quality
from aedes.llm.mixing import mix_sources, repeating_weights
from aedes.llm.sharding import balanced_shards

NAMES = ["stratum", "shard", "slot", "target", "source_size", "taken"]


def frame(spark, *more):
    rows = [(n, " ".join(f"w{(n * 31 + i) % 997}" for i in range(20)), "en", "ab"[n % 2], 20) for n in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    return df.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in (*NAMES, *more)])


def test_operators_take_clashing_names(spark):
    docs = frame(spark)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(quality.measure_quality(docs), labels)
    assert judged.where("kept and stratum = concat('stratum of ', doc_id)").count() == 40
    mixed = mix_sources(docs, repeating_weights([1.0]))
    assert mixed.agg(F.sum("taken")).first()[0] > 0 and mixed.where("slot = concat('slot of ', doc_id)").count() == 40
    placed = balanced_shards(docs.withColumn("link", F.lit(None).cast("string")), 4)
    assert sorted((r["shard"], r["slot"]) for r in placed.collect()) == [(s, n) for s in range(4) for n in range(10)]


def test_source_mix_stage_keeps_the_documents_own_columns(spark):
    docs = frame(spark)
    mixed = corpus_pipeline.source_mix(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert 55 <= len(rows) <= 65
    assert all(r["size"] == 20 and all(r[c] == f"{c} of {r['doc_id']}" for c in NAMES) for r in rows)
