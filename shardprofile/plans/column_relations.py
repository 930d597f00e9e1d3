"""How columns of the long-form datasets relate: which determine others, and which can be joined.

Values are compared as text by two 64-bit hashes, so long texts are never
shuffled.  Rows are counted per value before columns are paired, so the work on
pairs grows with distinct values and with the number of columns, not with
repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions.numbers import trimmed
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.datasets import _WITH, _scoped
from shardprofile.sources.tables import field_cells, source_files


def text_hash(text: Column) -> Column:
    """128 bits that tell texts apart, null for null."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and ordered pair of listed columns, how far the first determines the second.

    ``n_exceptions`` is the smallest number of rows to remove so that every value
    of ``column_name`` goes with one value of ``dependent_column_name``; only the
    ``n_rows`` rows holding both count.  Where a row has several cells for one
    column, the cell whose name comes first counts.
    """
    listed, cells = _scoped(spark, folder)
    columns = listed.select("dataset_id", "key").distinct()
    cell = F.struct("key", "column_name", text_hash(F.col("raw_value")).alias("value"))
    lines = (
        cells.join(columns, ["dataset_id", "key"])
        .groupBy("dataset_id", "file_id", "line_no").agg(F.array_sort(F.collect_set(cell)).alias("cells"))
    )
    first = F.filter("cells", lambda c, i: (i == 0) | (F.get(F.col("cells"), i - 1)["key"] != c["key"]))
    held = lines.select("dataset_id", F.filter(first, lambda c: c["value"].isNotNull()).alias("cells"))
    pairs = held.select("dataset_id", "cells", F.explode("cells").alias("a")).select(
        "dataset_id", "a", F.explode(F.filter("cells", lambda c: c["key"] > F.col("a.key"))).alias("b")
    )
    counted = pairs.groupBy(
        "dataset_id", F.col("a.key").alias("a"), F.col("b.key").alias("b"), F.col("a.value").alias("va"), F.col("b.value").alias("vb")
    ).agg(F.count(F.lit(1)).alias("n"))
    directions = F.array(
        F.struct(F.col("a").alias("key"), F.col("b").alias("other"), F.col("va").alias("value")),
        F.struct(F.col("b").alias("key"), F.col("a").alias("other"), F.col("vb").alias("value")),
    )
    per_value = counted.select("dataset_id", "n", F.explode(directions).alias("d")).groupBy("dataset_id", "d.key", "d.other", "d.value").agg(
        F.sum("n").alias("n"), F.max("n").alias("most")
    )
    figures = per_value.groupBy("dataset_id", "key", "other").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"), F.sum(F.col("n") - F.col("most")).alias("n_exceptions")
    )
    every = columns.join(columns.withColumnRenamed("key", "other"), "dataset_id").where("key <> other")
    return every.join(figures, ["dataset_id", "key", "other"], "left").select(
        "dataset_id", F.col("key").alias("column_name"), F.col("other").alias("dependent_column_name"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_values", "n_exceptions")),
    )


def joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of columns of different datasets that share values, in both directions.

    ``n_joined_rows`` is the size of a join on the pair and ``share`` the part of
    the first column's distinct values that the other has too.  Names that differ
    in case only are one column; null and blank cells hold no value.
    """
    text = F.col("raw_value")
    cells = field_cells(spark, folder).where(F.length(trimmed(text)) > 0).select(
        "file_id", "line_no", "column_name", text_hash(text).alias("value")
    ).distinct()
    per_file = cells.groupBy("file_id", F.lower("column_name").alias("column_name"), "value").agg(F.count(F.lit(1)).alias("n"))
    held = (
        per_file.join(source_files(spark, folder).select("file_id", "dataset_id"), "file_id")
        .groupBy("dataset_id", "column_name", "value").agg(F.sum("n").alias("n"))
    )
    # One entry per column that holds the value, however many rows do.
    owners = held.groupBy("value").agg(F.collect_list(F.struct("dataset_id", "column_name", "n")).alias("columns"))
    sides = owners.where(F.size("columns") > 1).select("columns", F.explode("columns").alias("a"))
    pairs = sides.select("a", F.explode(F.filter("columns", lambda c: c["dataset_id"] != F.col("a.dataset_id"))).alias("b"))
    shared = pairs.groupBy(
        "a.dataset_id", "a.column_name", F.col("b.dataset_id").alias("other_dataset_id"), F.col("b.column_name").alias("other_column_name")
    ).agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("a.n") * F.col("b.n")).alias("n_joined_rows"))
    sizes = held.groupBy("dataset_id", "column_name").agg(F.count(F.lit(1)).alias("n_values"))
    return shared.join(sizes, ["dataset_id", "column_name"]).select(
        "dataset_id", "column_name", "other_dataset_id", "other_column_name", "n_shared",
        (F.col("n_shared") / F.col("n_values")).alias("share"), "n_joined_rows",
    )


# Reference SQL (DuckDB) stating what the jobs above return.
COLUMN_DEPENDENCIES_SQL = (
    _WITH + ", cols AS (SELECT DISTINCT dataset_id, lower(column_name) AS key FROM listed), "
    "v AS (SELECT c.* FROM cells c JOIN cols USING (dataset_id, key) "
    "QUALIFY row_number() OVER (PARTITION BY file_id, line_no, key ORDER BY column_name) = 1), "
    "p AS (SELECT a.dataset_id, a.key, b.key AS other, a.raw_value AS x, b.raw_value AS y, count(*) AS n FROM v a "
    "JOIN v b USING (file_id, line_no) WHERE a.key <> b.key AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT dataset_id, key, other, x, sum(n) AS n, max(n) AS most FROM p GROUP BY ALL) "
    "SELECT a.dataset_id, a.key AS column_name, b.key AS dependent_column_name, coalesce(sum(n), 0)::BIGINT AS n_rows, "
    "count(x)::BIGINT AS n_values, coalesce(sum(n - most), 0)::BIGINT AS n_exceptions FROM cols a JOIN cols b "
    "ON a.dataset_id = b.dataset_id AND a.key <> b.key LEFT JOIN g ON g.dataset_id = a.dataset_id AND g.key = a.key "
    "AND g.other = b.key GROUP BY ALL"
)
JOINABLE_COLUMNS_SQL = (
    "WITH c AS (SELECT DISTINCT * FROM field_cells), "
    "h AS (SELECT dataset_id, lower(column_name) AS name, raw_value AS v, count(*) AS n FROM c JOIN source_files USING (file_id) "
    f"WHERE length({sql.trim('raw_value')}) > 0 GROUP BY ALL), "
    "s AS (SELECT dataset_id, name, count(*) AS n_values FROM h GROUP BY ALL) "
    "SELECT a.dataset_id, a.name AS column_name, b.dataset_id AS other_dataset_id, b.name AS other_column_name, "
    "count(*)::BIGINT AS n_shared, count(*) / any_value(n_values) AS share, sum(a.n * b.n)::BIGINT AS n_joined_rows "
    "FROM h a JOIN h b ON a.v = b.v AND a.dataset_id <> b.dataset_id JOIN s ON s.dataset_id = a.dataset_id AND s.name = a.name GROUP BY ALL"
)
