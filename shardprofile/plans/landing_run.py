"""One run from raw CSV files to typed rows, with everything set aside accounted for.

Files with an unexpected header are refused whole.  Of the others, lines with a
wrong number of fields are quarantined and the rest is loaded, ages and salaries
as numbers.  Every run writes its tables to folders of its own and then commits
them together, so readers see all tables of one run, a stopped run shows nothing
and a repeated run leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions.numbers import is_bad_number_text, parse_number
from shardprofile.operators.profile import profile, with_empty_groups
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.csv_jobs import _WITH, _filled_typed, _typed
from shardprofile.plans.people import NUMERICS, STRINGS
from shardprofile.sources import csv_text
from shardprofile.sources.storage import append_commit, fresh_path, latest_version, new_folder, read_version, write_table
from shardprofile.sources.tables import csv_lines, source_files

TABLES = ("people", "refused_files", "quarantined_lines", "rejected_fields", "profiles")
COUNTS = ("n_files", "n_files_refused", "n_lines", "n_lines_quarantined", "n_rows_loaded", "n_fields_rejected")


def parsed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of ``files`` with dataset, number of fields, name, age and salary; ``line`` only where that number is wrong."""
    raw = csv_text.data_lines(lines).join(files.select("file_id", "dataset_id"), "file_id").select(
        "dataset_id", "file_id", "line_no", "text", csv_text.raw_fields(F.col("text")).alias("raw")
    )
    fields = F.transform("raw", csv_text.unquote)
    regular = F.size("raw") == len(csv_text.PERSON_COLUMNS)
    return raw.select(
        "dataset_id", "file_id", "line_no", F.size("raw").cast("bigint").alias("n_fields"), F.when(~regular, F.col("text")).alias("line"),
        *[csv_text.field(fields, i + 1).alias(c) for i, c in enumerate(csv_text.PERSON_COLUMNS)],
    )


def landing_tables(spark: SparkSession, lines: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """The tables of a run by name; lines are split into fields once, into a table that all of them read."""
    checked = csv_text.header_check(lines).join(manifest.select("file_id", "dataset_id"), "file_id")
    checked = write_table(spark, checked, fresh_path(spark, "checked-headers"))
    parsed = write_table(spark, parsed_lines(lines, checked.where("passes")), fresh_path(spark, "parsed-lines"))
    loaded = parsed.where("line is null")
    bad = [F.when(is_bad_number_text(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in NUMERICS]
    rejected = loaded.select("dataset_id", "file_id", "line_no", F.explode(F.array_compact(F.array(*bad))).alias("field"))

    per_line = parsed.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("line").alias("n_lines_quarantined"), F.count_if(F.col("line").isNull()).alias("n_rows_loaded"),
        F.sum(F.when(F.col("line").isNull(), sum(F.coalesce(is_bad_number_text(F.col(c)), F.lit(False)).cast("int") for c in NUMERICS))).alias("n_fields_rejected"),
    )
    per_file = checked.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_files"), F.count_if(~F.col("passes")).alias("n_files_refused"))
    counts = per_file.join(per_line, "dataset_id", "left").select("dataset_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS))
    figures = with_empty_groups(per_file, profile(loaded, STRINGS, NUMERICS, group_by="dataset_id"), ["dataset_id"], STRINGS, NUMERICS)
    return {
        "people": loaded.select("dataset_id", "file_id", "line_no", *STRINGS, *(parse_number(F.col(c)).alias(c) for c in NUMERICS)),
        "refused_files": checked.where("not passes").select("dataset_id", "file_id", "header"),
        "quarantined_lines": parsed.where("line is not null").select("dataset_id", "file_id", "line_no", "n_fields", "line"),
        "rejected_fields": rejected.select("dataset_id", "file_id", "line_no", "field.*"),
        "profiles": counts.join(figures, "dataset_id"),
    }


def csv_landing_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the raw CSV files of the manifest and return the reconciled profile of each dataset.

    The run's tables are committed under ``out`` (a fresh folder by default) and
    read with ``storage.read_current(spark, out, name)`` for a name of ``TABLES``.
    Typed rows lie in one folder per dataset.
    """
    out = out or fresh_path(spark, "landing-run")
    manifest = source_files(spark, folder)
    lines = csv_lines(spark, folder).join(manifest.select("file_id"), "file_id", "left_semi")
    current = latest_version(spark, out)
    version = 0 if current is None else current + 1
    commits = []
    for name, table in landing_tables(spark, lines, manifest).items():
        path = new_folder(f"{out}/{name}")
        writer = table.write.partitionBy("dataset_id") if name == "people" else table.write
        writer.parquet(path)
        commits.append((version, name, path))
    append_commit(spark, f"{out}/_commits", commits, "version bigint, part string, path string")
    return read_version(spark, out, version, "profiles")


# Reference SQL (DuckDB) stating what the job above returns.
CSV_LANDING_RUN_SQL = (
    _WITH + ", input AS (SELECT f.file_id, f.dataset_id, passes FROM files f JOIN checks USING (file_id)), "
    "kept AS (SELECT i.dataset_id, d.file_id, len(raw) AS n_fields, f[1] AS name, f[2] AS age, f[3] AS salary FROM data d JOIN input i USING (file_id) WHERE passes), "
    "loaded AS (SELECT * FROM kept WHERE n_fields = 3) "
    "SELECT c.*, " + ", ".join(f"p.{c}" for c in ["name_unique_count", "name_total_count", *(f"{n}_{k}" for n in NUMERICS for k in ("sum", "avg", "min", "max", "count"))])
    + " FROM (SELECT dataset_id, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE NOT passes)::BIGINT AS n_files_refused, "
    "(SELECT count(*) FROM kept k WHERE k.dataset_id = i.dataset_id)::BIGINT AS n_lines, "
    "(SELECT count(*) FROM kept k WHERE k.dataset_id = i.dataset_id AND n_fields <> 3)::BIGINT AS n_lines_quarantined, "
    "(SELECT count(*) FROM loaded k WHERE k.dataset_id = i.dataset_id)::BIGINT AS n_rows_loaded, "
    f"(SELECT coalesce(sum({sql.bad('age')}::INT + {sql.bad('salary')}::INT), 0) FROM loaded k WHERE k.dataset_id = i.dataset_id)::BIGINT AS n_fields_rejected "
    "FROM input i GROUP BY dataset_id) c JOIN ("
    + _filled_typed(
        "SELECT DISTINCT dataset_id FROM input", "dataset_id",
        f"SELECT dataset_id, {sql.people_figures()} FROM ({_typed('loaded')}) GROUP BY dataset_id",
    )
    + ") p USING (dataset_id)"
)
