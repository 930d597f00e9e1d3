"""Exports that are delivered again: what changed, and every earlier state.

Files with the same path are deliveries of one export, in order of arrival, then
file_id.  Their person rows are compared as bags: a row is its name, age and
salary, and what counts is how often each delivery holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import person_records, source_files

CONTENT = ["name", "age", "salary"]


def deliveries(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file with records: path, its number among the path's deliveries, and the one before it."""
    held = files.join(records.select("file_id").distinct(), "file_id", "left_semi")
    in_order = Window.partitionBy("path").orderBy("landed_at", "file_id")
    return held.select(
        "file_id", "path", "landed_at", F.row_number().over(in_order).alias("delivery"),
        F.lag("file_id").over(in_order).alias("previous_file_id"), F.lead("landed_at").over(in_order).alias("replaced_at"),
    )


def counted_contents(records: DataFrame) -> DataFrame:
    """How often each file holds each distinct row, a record delivered twice counting once."""
    once = records.select("file_id", "record_id", *CONTENT).dropDuplicates(["record_id"])
    return once.groupBy("file_id", *CONTENT).agg(F.count(F.lit(1)).alias("n_rows"))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each further delivery of a path keeps, adds and removes against the one before it.

    Only files of paths delivered more than once are compared.  Each of their
    distinct rows counts for its own delivery and against the next, so no two
    files are ever joined with each other.
    """
    records = person_records(spark, folder)
    again = deliveries(records, source_files(spark, folder)).where("previous_file_id is not null")
    ends = again.select(F.explode(F.array(
        F.struct("file_id", F.col("file_id").alias("change"), F.lit(1).alias("new"), F.lit(0).alias("old")),
        F.struct(F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("change"), F.lit(0).alias("new"), F.lit(1).alias("old")),
    )).alias("end")).select("end.*")
    contents = counted_contents(records.join(ends.select("file_id").distinct(), "file_id", "left_semi"))
    compared = contents.join(ends, "file_id").groupBy("change", *CONTENT).agg(
        F.sum(F.col("n_rows") * F.col("new")).alias("new"), F.sum(F.col("n_rows") * F.col("old")).alias("old")
    )
    kept = F.least("new", "old")
    changes = compared.groupBy(F.col("change").alias("file_id")).agg(
        F.sum(kept).alias("n_kept"), F.sum(F.col("new") - kept).alias("n_added"), F.sum(F.col("old") - kept).alias("n_removed")
    )
    return again.join(changes, "file_id").select("file_id", "path", "previous_file_id", "n_kept", "n_added", "n_removed")


def people_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every state of every export, written as a table (``out``, a fresh folder by default).

    One row per path, distinct person row and unbroken run of deliveries that hold
    it equally often, with the arrival of the run's first delivery and of the one
    that ended it.  The rows valid at a delivery, each taken ``n_rows`` times, are
    exactly that delivery.
    """
    records = person_records(spark, folder)
    known = deliveries(records, source_files(spark, folder))
    held = counted_contents(records).join(known, "file_id")
    in_order = Window.partitionBy("path", *CONTENT).orderBy("delivery")
    goes_on = (F.lag("delivery").over(in_order) == F.col("delivery") - 1) & (F.lag("n_rows").over(in_order) == F.col("n_rows"))
    runs = held.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    first = F.min(F.struct("delivery", "file_id", "landed_at"))
    last = F.max(F.struct("delivery", "replaced_at"))
    history = runs.groupBy("path", *CONTENT, "run", "n_rows").agg(first.alias("first"), last.alias("last")).select(
        "path", *CONTENT, "n_rows", F.col("first.file_id").alias("first_file_id"),
        F.col("first.landed_at").alias("valid_from"), F.col("last.replaced_at").alias("valid_to"),
    )
    return write_table(spark, history, out or fresh_path(spark, "people-history"))


# Reference SQL (DuckDB) stating what the jobs above return.
_DELIVERIES = (
    "WITH once AS (SELECT DISTINCT record_id, file_id, name, age, salary FROM person_records), "
    "d AS (SELECT file_id, path, landed_at, row_number() OVER w AS i, lag(file_id) OVER w AS previous_file_id FROM source_files "
    "WHERE file_id IN (SELECT file_id FROM once) WINDOW w AS (PARTITION BY path ORDER BY landed_at, file_id)), "
    "c AS (SELECT file_id, name, age, salary, count(*) AS n FROM once GROUP BY ALL)"
)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in CONTENT)
REDELIVERY_CHANGES_SQL = (
    _DELIVERIES + ", kept AS (SELECT d.file_id, sum(least(a.n, b.n)) AS n FROM d JOIN c a USING (file_id) "
    f"JOIN c b ON b.file_id = d.previous_file_id AND {_SAME} GROUP BY d.file_id), "
    "sizes AS (SELECT file_id, sum(n) AS n FROM c GROUP BY file_id) "
    "SELECT d.file_id, path, previous_file_id, coalesce(k.n, 0)::BIGINT AS n_kept, (s.n - coalesce(k.n, 0))::BIGINT AS n_added, "
    "(p.n - coalesce(k.n, 0))::BIGINT AS n_removed FROM d LEFT JOIN kept k USING (file_id) JOIN sizes s USING (file_id) "
    "JOIN sizes p ON p.file_id = previous_file_id"
)
