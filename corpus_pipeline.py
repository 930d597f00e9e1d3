"""From raw documents to training shards, one stage after the other.

Each stage takes the documents that the one before kept and returns those that
it keeps; ``run`` writes every stage's result to the session's checkpoint folder
and reads it again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.llm import contamination, language, mixing, shards, simhash
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import table_path

SHARD_BYTES = 64 << 20


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no language."""
    model = language.train(docs.where(~language.is_held_out(F.col("doc_id"))))
    return language.filter_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = docs.select(F.struct("*").alias("row"))  # keeps columns that are named like those of the mix
    mixed = mixing.mix(rows, key="row.doc_id", source="row.source", text="row.text")
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("repeat")
    return mixed.where("copies > 0").select("row", repeats).select("row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the shard of each document."""
    return shards.deal_into_shards(docs, SHARD_BYTES)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, folder), fresh_path(spark, "corpus"))
    return docs
