"""Checks of the landing manifest: late files, orphans and identical files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.operators.partials import finish_partials, partial_profiles
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.people import NUMERICS, PEOPLE_PROFILE_BY_FILE_SQL, STRINGS, people_figures
from shardprofile.sources.storage import commit_version, fresh_path, read_current
from shardprofile.sources.tables import csv_lines, field_cells, person_records, source_files

# Landing batches are six-hour periods counted from 2025-01-01 00:00 UTC,
# the first being batch 1.
BATCH_EPOCH_MICROS = 1_735_689_600_000_000
BATCH_MICROS = 6 * 3600 * 1_000_000


def due_batch(landed_at: F.Column) -> F.Column:
    """The batch a file arriving at ``landed_at`` belongs to."""
    return (F.floor((F.unix_micros(landed_at) - F.lit(BATCH_EPOCH_MICROS)) / F.lit(BATCH_MICROS)) + 1).cast("bigint")


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files picked up by a later batch than their arrival time implies."""
    files = source_files(spark, folder).select("file_id", "batch_id", due_batch(F.col("landed_at")).alias("due_batch"))
    return files.where(F.col("batch_id") > F.col("due_batch")).select(
        "file_id", "batch_id", "due_batch", (F.col("batch_id") - F.col("due_batch")).alias("delay")
    )


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Files of each dataset per exact header spelling, to find feeds whose layout drifts."""
    return source_files(spark, folder).groupBy("dataset_id", "header").agg(F.count(F.lit(1)).alias("n_files"))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three row tables whose file is missing from the manifest.

    Each table is counted per file before the anti-join, so only one row per
    file meets the manifest.
    """
    known = source_files(spark, folder).select("file_id")
    parts = []
    for name, df in (
        ("person_records", person_records(spark, folder)),
        ("csv_lines", csv_lines(spark, folder)),
        ("field_cells", field_cells(spark, folder)),
    ):
        counts = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.join(known, "file_id", "left_anti").select("file_id", F.lit(name).alias("source"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_content_groups(records: DataFrame) -> DataFrame:
    """Files whose set of (line_no, name, age, salary) equals another file's.

    Rows are read once and compared by a 128-bit hash of their values, so only
    hashes are shuffled.  A file's fingerprint is the number of its distinct
    rows and the sums of both halves of their hashes, which do not depend on row
    order; sums are decimals, so a file of billions of rows cannot overflow them.
    """
    cols = ["line_no", "name", "age", "salary"]
    # Hashes pass over nulls, so the flags tell a value from the same one a column further on.
    hashed = [*cols, *(F.col(c).isNull() for c in cols)]
    rows = records.select("file_id", F.xxhash64(*hashed).alias("h1"), F.xxhash64(F.lit(1), *hashed).alias("h2")).distinct()
    files = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("h1", "h2"))
    )
    groups = files.groupBy("n", "h1", "h2").agg(F.min("file_id").alias("group_file_id"), F.count(F.lit(1)).alias("n_files"))
    return files.join(groups.where("n_files > 1"), ["n", "h1", "h2"]).select("file_id", "group_file_id", "n_files")


def identical_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file in a group of two or more files with equal content."""
    return file_content_groups(person_records(spark, folder))


def distinct_content_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile with each set of identical files counted once, each record once."""
    records = person_records(spark, folder)
    dropped = file_content_groups(records).where(F.col("file_id") != F.col("group_file_id")).select("file_id")
    kept = records.join(dropped, "file_id", "left_anti").dropDuplicates(["record_id"])
    return people_figures(kept)


def latest_per_path(rows: DataFrame) -> DataFrame:
    """Keep, for each path, the rows of its delivery with the latest landed_at.

    Ties go to the larger file_id.  Every delivery of a path carries its own
    landed_at, so the outcome does not depend on the order deliveries are
    merged in.
    """
    current = rows.groupBy("path").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    return rows.join(current, ["path", "file_id"], "left_semi")


def upsert_profiles(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Upsert per-file profile rows (with path and landed_at) into a table keyed by path.

    The table is versioned: the merge of its current version with the
    incoming rows is committed as the next version, so a failed run leaves
    the previous version in place.
    """
    existing = read_current(spark, table)
    both = incoming if existing is None else existing.unionByName(incoming)
    merged = latest_per_path(both).dropDuplicates(["path"])
    commit_version(spark, table, merged)
    return read_current(spark, table)


def profile_upsert_by_path(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Per-path table of file profiles; a re-delivered path replaces its profile.

    Files are profiled from per-file partials, joined to the manifest (only
    files in both count) and upserted by path.
    """
    per_file = finish_partials(partial_profiles(person_records(spark, folder), "file_id", STRINGS, NUMERICS))
    files = source_files(spark, folder).select("file_id", "path", "landed_at")
    deliveries = per_file.join(files, "file_id")
    out = upsert_profiles(spark, table or fresh_path(spark, "profiles-by-path"), deliveries)
    figures = [c for c in per_file.columns if c != "file_id"]
    return out.select("path", "file_id", *figures)


# Reference SQL (DuckDB) stating what the jobs above return.
LATE_FILES_SQL = (
    "SELECT file_id, batch_id, due_batch, (batch_id - due_batch)::BIGINT AS delay FROM ("
    f"SELECT file_id, batch_id, (1 + floor((epoch_us(landed_at) - {BATCH_EPOCH_MICROS}) / {BATCH_MICROS}))::BIGINT "
    "AS due_batch FROM source_files) WHERE batch_id > due_batch"
)
HEADER_VARIANTS_SQL = "SELECT dataset_id, header, count(*)::BIGINT AS n_files FROM source_files GROUP BY ALL"
ORPHAN_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT file_id, '{t}' AS source, count(*)::BIGINT AS n_rows FROM {t} "
    "WHERE file_id NOT IN (SELECT file_id FROM source_files) GROUP BY file_id"
    for t in ("person_records", "csv_lines", "field_cells")
)
_GROUPS = (
    "contents AS (SELECT file_id, list_sort(list(DISTINCT {'l': line_no, 'n': name, 'a': age, 's': salary})) AS content "
    "FROM person_records GROUP BY file_id), "
    "groups AS (SELECT content, min(file_id) AS group_file_id, count(*) AS n_files FROM contents "
    "GROUP BY content HAVING count(*) > 1), "
    "members AS (SELECT c.file_id, g.group_file_id, g.n_files::BIGINT AS n_files FROM contents c "
    "JOIN groups g ON c.content IS NOT DISTINCT FROM g.content)"
)
IDENTICAL_FILE_GROUPS_SQL = f"WITH {_GROUPS} SELECT * FROM members"
DISTINCT_CONTENT_PROFILE_SQL = (
    f"WITH {_GROUPS}, kept AS (SELECT * FROM person_records WHERE file_id NOT IN "
    "(SELECT file_id FROM members WHERE file_id <> group_file_id) "
    "QUALIFY row_number() OVER (PARTITION BY record_id) = 1) "
    f"SELECT {sql.people_figures()} FROM (SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM kept)"
)
PROFILE_UPSERT_BY_PATH_SQL = (
    "WITH cur AS (SELECT path, file_id FROM source_files WHERE file_id IN (SELECT file_id FROM person_records) "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1) "
    f"SELECT cur.path, p.* FROM cur JOIN ({PEOPLE_PROFILE_BY_FILE_SQL}) p USING (file_id)"
)
