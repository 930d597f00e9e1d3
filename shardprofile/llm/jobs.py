"""The operators of this subpackage applied to the tables of a folder.

Every job takes a session and a folder of Parquet tables and works on whole
tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.llm import contamination, fill_middle, language, lines, mixing, quality, shards, simhash, tokens, toxicity, vectors
from shardprofile.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~language.is_held_out(F.col("doc_id"))))
    inputs = docs.select("doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.identify(inputs, model)


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_read(spark, folder, "documents", "doc_id", "text"))
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds, as a digest of what is left."""
    docs = lines.drop_repeated_lines(_read(spark, folder, "documents", "doc_id", "text"))
    kept = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of every document, none over ``max_bytes`` of text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = _read(spark, folder, "documents", "doc_id", "text").withColumn("n_bytes", n_bytes)
    return shards.deal_into_shards(docs, max_bytes).select("doc_id", "n_bytes", "shard", "shard_bytes")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix(_read(spark, folder, "documents", "doc_id", "source", "text"))
    taken = F.col("size") * F.col("copies")
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", max_tokens: int = 1024
) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``max_tokens``.

    ``tokenizer`` is a file's path, or its name in the folder that TOKENIZER_DIR names.
    """
    settings = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer).read_text(encoding="utf-8")
    counted = tokens.count_tokens(_read(spark, folder, "documents", "doc_id", "text"), settings)
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    benchmark = _read(spark, folder, "benchmark", "item_id", "text")
    found = contamination.find_passages(_read(spark, folder, "documents", "doc_id", "text"), benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(_read(spark, folder, "embeddings", "vec_id", "embedding"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    labels = _read(spark, folder, "labels", "doc_id", "toxic").where(~language.is_held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select(
        "doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence",
    )


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    cut = fill_middle.fill_in_middle(_read(spark, folder, "documents", "doc_id", "text"))
    restored = fill_middle.restore(F.col("fim_text"), F.col("form"))
    return cut.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the good ones among four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    good = _read(spark, folder, "labels", "doc_id", "quality").where(~held_out & (F.col("quality") == 1))
    scored = quality.score_quality(docs, quality.train(docs, good))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
