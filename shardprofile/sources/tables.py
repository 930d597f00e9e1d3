"""Loading the landing tables.

All tables are Parquet, one dataset per table under a common folder:
``datasets``, ``source_files``, ``person_records``, ``csv_lines`` and
``field_cells``.  Readers select only the columns a job needs, so Spark
prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("datasets", "source_files", "person_records", "csv_lines", "field_cells")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table of ``folder``, partitioned as it is stored."""
    return spark.read.parquet(table_path(folder, name))


def person_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_records")


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def field_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "field_cells")


def datasets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "datasets")
