"""Estimated distinct names in bounded memory, globally, per file and per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions.numbers import with_number_parts
from shardprofile.operators.aggregates import finish_numeric, numeric_state
from shardprofile.operators.distinct import approx_unique, merge_sketches, null_flag, sketch, sketch_estimate
from shardprofile.sources.tables import person_records, source_files

NUMERICS = ("age", "salary")


def approx_name_unique_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: estimated distinct names over all person records."""
    df = person_records(spark, folder)
    return df.agg(approx_unique(F.col("name")).alias("name_unique_estimate"))


def approx_unique_names_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names of each file."""
    df = person_records(spark, folder)
    return df.groupBy("file_id").agg(approx_unique(F.col("name")).alias("name_unique_estimate"))


def approx_unique_names_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names per landing batch, merged from per-file sketches.

    Each file gets one sketch (and a null flag) on the map side; the sketches
    are joined to the manifest and unioned per batch, so the estimate of any
    set of files is a merge of their sketches.
    """
    per_file = person_records(spark, folder).groupBy("file_id").agg(
        sketch(F.col("name")).alias("sk"), null_flag(F.col("name")).alias("has_null")
    )
    files = source_files(spark, folder).select("file_id", "batch_id")
    per_batch = per_file.join(files, "file_id").groupBy("batch_id").agg(
        merge_sketches(F.col("sk")).alias("sk"), F.max("has_null").alias("has_null")
    )
    return per_batch.select(
        "batch_id", (sketch_estimate(F.col("sk")) + F.col("has_null")).cast("bigint").alias("name_unique_estimate")
    )


def _profile_with_estimates(records: DataFrame, *keys: str) -> DataFrame:
    df = with_number_parts(records, NUMERICS)
    aggs = [approx_unique(F.col("name")).alias("name_unique_count"), F.count(F.lit(1)).alias("name_total_count")]
    for n in NUMERICS:
        aggs += numeric_state(df, n)
    return df.groupBy(*keys).agg(*aggs).select(
        *keys, "name_unique_count", "name_total_count", *[c for n in NUMERICS for c in finish_numeric(n)]
    )


def approx_people_profile(spark: SparkSession, folder: str) -> DataFrame:
    """people_profile with the distinct name count estimated, in one pass.

    Without an exact distinct count the aggregation needs no shuffle by
    name: every task folds its rows into one sketch and one numeric state.
    """
    return _profile_with_estimates(person_records(spark, folder))


def approx_people_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """people_profile_by_file with distinct names estimated: one shuffled row per task and file, however many names."""
    return _profile_with_estimates(person_records(spark, folder), "file_id")
