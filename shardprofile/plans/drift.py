"""How the columns of long-form datasets change from one landing batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardprofile.functions.numbers import parse_number
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.datasets import _WITH, COLUMN_KEYS, _scoped, listed_values
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import source_files

KEYS = ["dataset_id", *COLUMN_KEYS]


def dataset_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and listed column: missing share and average beside those of the batch before, and new values.

    New texts are those whose first batch this is; new numbers are rows below
    the smallest or above the largest finite number of all earlier batches.
    Batches are compared through their counted values, so the rows are read once
    and only one row per batch is put in order.
    """
    listed, cells = _scoped(spark, folder)
    number = parse_number(F.col("raw_value"))
    finite = F.abs(number) < float("inf")
    is_text = F.col("kind") == "string"
    per_file = listed_values(cells, listed).groupBy("file_id", *KEYS, "raw_value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_file.join(source_files(spark, folder).select("file_id", "batch_id"), "file_id")
    counted = counted.groupBy("batch_id", *KEYS, "raw_value").agg(F.sum("n").alias("n")).select(
        "*", F.when(~is_text & finite, number).alias("number"), F.when(is_text, F.col("raw_value").isNull()).otherwise(~F.coalesce(finite, F.lit(False))).alias("missing"),
    )
    counted = write_table(spark, counted, fresh_path(spark, "batch-values"))

    batches = counted.groupBy("batch_id", *KEYS).agg(
        (F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)) / F.sum("n")).alias("missing_share"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("avg"),
        F.min("number").alias("least"), F.max("number").alias("most"),
    )
    in_order = Window.partitionBy(*KEYS).orderBy("batch_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = batches.select(
        "batch_id", *KEYS, "missing_share", "avg",
        *(F.lag(c).over(in_order).alias(f"previous_{c}") for c in ("batch_id", "missing_share", "avg")),
        F.min("least").over(earlier).alias("floor"), F.max("most").over(earlier).alias("ceiling"),
    )
    firsts = counted.where(is_text & F.col("raw_value").isNotNull()).groupBy(*KEYS, "raw_value").agg(F.min("batch_id").alias("batch_id"))
    new_texts = firsts.groupBy("batch_id", *KEYS).agg(F.count(F.lit(1)).alias("new_texts"))
    outside = (F.col("number") < F.col("floor")) | (F.col("number") > F.col("ceiling"))
    new_numbers = (
        counted.where("number is not null").join(placed.select("batch_id", *KEYS, "floor", "ceiling"), ["batch_id", *KEYS])
        .where(outside).groupBy("batch_id", *KEYS).agg(F.sum("n").alias("new_numbers"))
    )
    found = placed.join(new_texts, ["batch_id", *KEYS], "left").join(new_numbers, ["batch_id", *KEYS], "left")
    return found.select(
        "dataset_id", "batch_id", *COLUMN_KEYS, "previous_batch_id", "missing_share", "previous_missing_share", "avg", "previous_avg",
        F.coalesce("new_texts", "new_numbers", F.lit(0)).cast("bigint").alias("new_count"),
    )


# Reference SQL (DuckDB) stating what the job above returns.
DATASET_DRIFT_BY_BATCH_SQL = (
    _WITH + f", read AS (SELECT v.*, batch_id, CASE WHEN kind = 'numeric' AND isfinite({sql.num('v')}) THEN {sql.num('v')} END AS x "
    "FROM vals v JOIN (SELECT file_id, batch_id FROM source_files) USING (file_id)), "
    "rows_of AS (SELECT *, kind = 'string' AND v IS NOT NULL AND batch_id = min(batch_id) OVER "
    "(PARTITION BY dataset_id, kind, column_name, v) AS is_first FROM read), "
    "batches AS (SELECT dataset_id, batch_id, column_name, kind, avg((CASE WHEN kind = 'string' THEN v IS NULL ELSE x IS NULL END)::INT) AS missing_share, "
    "avg(x) AS avg, min(x) AS least, max(x) AS most, count(DISTINCT v) FILTER (WHERE is_first) AS new_texts FROM rows_of GROUP BY ALL), "
    "placed AS (SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(missing_share) OVER w AS previous_missing_share, lag(avg) OVER w AS previous_avg, "
    "min(least) OVER e AS floor, max(most) OVER e AS ceiling FROM batches "
    "WINDOW w AS (PARTITION BY dataset_id, kind, column_name ORDER BY batch_id), "
    "e AS (PARTITION BY dataset_id, kind, column_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) "
    "SELECT dataset_id, batch_id, column_name, kind, previous_batch_id, missing_share, previous_missing_share, avg, previous_avg, "
    "CASE WHEN kind = 'string' THEN new_texts ELSE (SELECT count(*) FROM read r WHERE r.dataset_id = p.dataset_id AND r.batch_id = p.batch_id "
    "AND r.column_name = p.column_name AND r.kind = 'numeric' AND (x < floor OR x > ceiling)) END::BIGINT AS new_count FROM placed p"
)
