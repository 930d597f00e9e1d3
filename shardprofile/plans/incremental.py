"""Incremental jobs: running profiles, restartable runs, loads and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardprofile.operators.aggregates import EXACT_SUMS, finish_numeric, merge_numeric_state, merged_exact_sum, state_columns
from shardprofile.operators.partials import PartialProfiles, merge_profiles, partial_profiles, regroup
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.csv_jobs import SCAN_WITH as CSV_WITH
from shardprofile.plans.csv_jobs import typed_people_rows
from shardprofile.plans.landing import latest_per_path
from shardprofile.plans.people import NUMERICS, STRINGS
from shardprofile.sources import csv_text
from shardprofile.sources.storage import (
    append_commit,
    commit_version,
    committed_rows,
    fresh_path,
    latest_version,
    new_attempt,
    new_folder,
    read_commits,
    read_current,
    read_version,
    write_attempt,
)
from shardprofile.sources.tables import csv_lines, person_records, source_files

PROFILE_COLUMNS = [
    "name_unique_count", "name_total_count",
    *[f"{n}_{k}" for n in NUMERICS for k in ("sum", "avg", "min", "max", "count")],
]
RUNNING_SCHEMA = ", ".join(f"{c} {'bigint' if c.endswith(('_id', '_count')) else 'double'}" for c in ("batch_id", *PROFILE_COLUMNS))


def advance_running_profile(spark: SparkSession, records: DataFrame, files: DataFrame, state_dir: str) -> None:
    """Carry the running person profile on over the batches not yet in it.

    ``files`` names the landing batch of each file.  The state holds the running
    figures after each batch and the names met so far, so a call reads the rows of
    new batches, the figures of the last one and those names.  A call stopped
    half-way is never committed, and the next one starts from the same state.
    Batches up to the last one taken are closed: rows that arrive for them later
    are not counted.
    """
    commits = read_commits(spark, f"{state_dir}/commits")
    latest = known = None
    if commits is not None:
        upto, attempt = commits.agg(F.max("upto"), F.max_by("attempt", "upto")).first()
        files = files.where(F.col("batch_id") > upto)
        records = records.join(files.select("file_id"), "file_id", "left_semi")
        latest = spark.read.parquet(f"{state_dir}/running/attempt={attempt}").where(F.col("batch_id") == upto)
        known = committed_rows(spark, f"{state_dir}/names", commits).select(F.col("value").alias("known"))
    parts = regroup(partial_profiles(records, "file_id", STRINGS, NUMERICS), files, "file_id", "batch_id")
    names = parts.values.groupBy("value").agg(F.min("batch_id").alias("batch_id"))
    if known is not None:
        names = names.join(known, F.col("value").eqNullSafe(F.col("known")), "left_anti")
    attempt = new_attempt()
    names = write_attempt(spark, names, f"{state_dir}/names", attempt)
    running = write_attempt(spark, running_states(parts.states, names, latest), f"{state_dir}/running", attempt)
    upto = running.agg(F.max("batch_id")).first()[0]
    if upto is not None:
        append_commit(spark, f"{state_dir}/commits", [(upto, attempt)], "upto bigint, attempt string")


def running_states(states: DataFrame, names: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Profile state of all rows up to and including each batch of ``states``.

    ``names`` has each new name with the batch that first holds it and ``latest``
    the running state before these batches.  The windows run over one row per batch.
    """
    cols = [c for n in NUMERICS for c in state_columns(n)]
    per_batch = states.groupBy("batch_id").agg(F.sum("rows").alias("rows"), *[a for n in NUMERICS for a in merge_numeric_state(n)])
    new_names = names.groupBy("batch_id").agg(F.count(F.lit(1)).alias("names"))
    steps = per_batch.join(new_names, "batch_id", "left").fillna(0, ["names"]).withColumn("new", F.lit(True))
    if latest is not None:
        steps = steps.unionByName(latest.withColumn("new", F.lit(False)))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        "batch_id", "new", *[F.sum(c).over(upto).alias(c) for c in ("rows", "names")], *[_running(c, upto) for c in cols]
    ).where("new").drop("new")


def running_profile(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The running profile after each batch taken so far, None before the first."""
    commits = read_commits(spark, f"{state_dir}/commits")
    if commits is None:
        return None
    return committed_rows(spark, f"{state_dir}/running", commits).select(
        "batch_id",
        F.col("names").alias("name_unique_count"),
        F.col("rows").alias("name_total_count"),
        *[c for n in NUMERICS for c in finish_numeric(n)],
    )


def _running(col: str, w: Window) -> F.Column:
    suffix = col.rsplit("__", 1)[1]
    if suffix == "min":
        return F.min(col).over(w).alias(col)
    if suffix == "max":
        return F.max(col).over(w).alias(col)
    if suffix in EXACT_SUMS:
        return merged_exact_sum(F.col(col), F.col(f"{col.rsplit('__', 1)[0]}__n"), w).alias(col)
    return F.sum(col).over(w).alias(col)


def incremental_people_profile(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Running person profile after each landing batch.

    With the ``state_dir`` of an earlier run only batches landed since are read;
    without one the run starts from nothing.
    """
    state_dir = state_dir or fresh_path(spark, "running-profile")
    files = source_files(spark, folder).select("file_id", "batch_id")
    advance_running_profile(spark, person_records(spark, folder), files, state_dir)
    profile = running_profile(spark, state_dir)
    if profile is None:
        return spark.createDataFrame([], RUNNING_SCHEMA)
    return profile


# Landing batches per partition of the staged rows.
BATCHES_PER_BLOCK = 64


def batch_block(batch_id: F.Column) -> F.Column:
    return F.floor(batch_id / F.lit(BATCHES_PER_BLOCK)).cast("bigint")


def stage_new_files(spark: SparkSession, folder: str, state_dir: str) -> list[tuple[int, str]]:
    """Stage the rows of files not staged yet; (number, path) of every pass that did so.

    A pass writes its files' rows, partitioned by blocks of landing batches, and
    the row count of each file into a new folder, and is committed afterwards; a
    pass stopped half-way is never committed.  Files are told apart one by one, so
    a file that lands late in an old batch is staged by the next pass.  Rows whose
    file is not in the manifest wait until it is.
    """
    commits = read_commits(spark, f"{state_dir}/staged_commits")
    passes = [] if commits is None else [tuple(r) for r in commits.select("pass", "path").orderBy("pass").collect()]
    files = source_files(spark, folder).select("file_id", "batch_id")
    if passes:
        files = files.join(spark.read.parquet(*[f"{path}/files" for _, path in passes]), "file_id", "left_anti")
    path = new_folder(f"{state_dir}/staged")
    rows = person_records(spark, folder).join(files, "file_id").withColumn("batch_block", batch_block(F.col("batch_id")))
    rows.hint("rebalance", "batch_block").write.partitionBy("batch_block").parquet(f"{path}/rows")
    if passes and spark.read.schema(rows.schema).parquet(f"{path}/rows").isEmpty():
        return passes
    staged = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    staged.groupBy("file_id", "batch_id").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{path}/files")
    passes.append((len(passes), path))
    append_commit(spark, f"{state_dir}/staged_commits", passes[-1:], "pass bigint, path string")
    return passes


# A step takes at least so many rows, and a pass at most about so many steps.
ROWS_PER_STEP = 100_000
STEPS_PER_PASS = 64


def steps_of(batches: list[tuple[int, int]], rows_per_step: int) -> list[tuple[int, int]]:
    """(first, last) batch of each step, for (batch, rows) in batch order.

    A step ends with the batch that brings it to ``rows_per_step`` rows, so a batch
    of that size or more never waits for a later one.
    """
    steps, first, rows = [], None, 0
    for batch, n in batches:
        first, rows = batch if first is None else first, rows + n
        if rows >= rows_per_step:
            steps.append((first, batch))
            first, rows = None, 0
    return steps if first is None else [*steps, (first, batches[-1][0])]


def restartable_profile(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    rows_per_step: int | None = None,
    stop_after_steps: int | None = None,
) -> DataFrame:
    """Profile person records batch by batch with durable progress.

    Each landing batch is profiled and committed in batch_id order; only batches so
    small that a commit would take longer than their rows share one, up to
    ``rows_per_step`` rows (1: every batch commits on its own).  By default that is
    ``ROWS_PER_STEP`` or, if larger, a ``STEPS_PER_PASS``-th of the rows of a pass, so
    commits do not grow in number with the input and a stop loses a small part of it.  A step writes its
    partial profile to a folder of its own, then commits a row naming its last
    batch and that folder.  A restarted run resumes after the last commit, so no
    file counts twice and none is skipped, files that landed since included
    (``stage_new_files``).  Folders of steps that never committed are ignored, and
    nothing written before is rewritten.  The final profile is merged from the
    committed partials and committed as a new version of the profile table.
    ``stop_after_steps`` stops the run after that many new steps.
    """
    commits = f"{state_dir}/commits"
    passes = stage_new_files(spark, folder, state_dir)
    progress = read_commits(spark, commits)
    done = {} if progress is None else dict(tuple(r) for r in progress.groupBy("pass").agg(F.max("last_batch")).collect())
    taken = 0
    for number, path in passes:
        sizes = spark.read.parquet(f"{path}/files").groupBy("batch_id").agg(F.sum("n_rows")).orderBy("batch_id").collect()
        size = rows_per_step or max(ROWS_PER_STEP, sum(n for _, n in sizes) // STEPS_PER_PASS)
        for first, last in steps_of([(b, n) for b, n in sizes if number not in done or b > done[number]], size):
            if taken == stop_after_steps:
                return _final_profile(spark, state_dir, False, person_records(spark, folder))
            in_blocks = F.col("batch_block").between(first // BATCHES_PER_BLOCK, last // BATCHES_PER_BLOCK)
            rows = spark.read.parquet(f"{path}/rows").where(in_blocks & F.col("batch_id").between(first, last))
            parts = partial_profiles(rows.withColumn("step", F.lit(last).cast("bigint")), "step", STRINGS, NUMERICS)
            step = new_folder(f"{state_dir}/steps")
            parts.states.write.parquet(f"{step}/states")
            parts.values.write.parquet(f"{step}/values")
            append_commit(spark, commits, [(number, last, step)], "pass bigint, last_batch bigint, path string")
            taken += 1
    return _final_profile(spark, state_dir, True, person_records(spark, folder))


def _final_profile(spark: SparkSession, state_dir: str, write: bool, records: DataFrame) -> DataFrame:
    """Merge the committed steps' partials; no commits give the profile of no rows."""
    commits = read_commits(spark, f"{state_dir}/commits")
    paths = [] if commits is None else [r["path"] for r in commits.collect()]
    if not paths:
        none = records.where(F.lit(False))
        profile = merge_profiles(partial_profiles(none, [], STRINGS, NUMERICS))
    else:
        states = spark.read.parquet(*[f"{p}/states" for p in paths])
        values = spark.read.parquet(*[f"{p}/values" for p in paths])
        profile = merge_profiles(PartialProfiles(states, values, ["step"], list(STRINGS), list(NUMERICS)))
    if write:
        version = commit_version(spark, f"{state_dir}/profile", profile.select(*PROFILE_COLUMNS))
        return read_version(spark, f"{state_dir}/profile", version)
    return profile.select(*PROFILE_COLUMNS)


def restartable_people_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The restartable profile run once to the end in a fresh state folder."""
    return restartable_profile(spark, folder, fresh_path(spark, "restartable-profile"))


def load_people_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write typed CSV rows into a table partitioned by dataset.

    Only the partitions of the datasets read are replaced (dynamic partition
    overwrite), so loading the same input again leaves the same table and
    other datasets' partitions are untouched.  Rows are rebalanced by dataset
    before writing; adaptive execution splits a dataset too large for one
    writer, so a dominant dataset does not land on one task.
    """
    table = table or fresh_path(spark, "people-table")
    rows = typed_people_rows(spark, folder)
    (
        rows.hint("rebalance", "dataset_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_id")
        .parquet(table)
    )
    loaded = spark.read.parquet(table)
    return loaded.select("dataset_id", "file_id", "line_no", "name", "age", "salary")


def deliveries_of(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(deliveries, rows): CSV files found in the manifest, and their csv_scan rows.

    Deliveries are (path, file_id, landed_at) of every such file, those with
    no data rows included, since a later empty delivery still replaces an
    earlier one.
    """
    lines = csv_lines(spark, folder)
    files = source_files(spark, folder).select("file_id", "path", "landed_at")
    deliveries = files.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    rows = csv_text.scan_lines(lines).join(deliveries, "file_id")
    return deliveries, rows


def merge_by_path(
    existing: DataFrame | None, known: DataFrame | None, rows: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge deliveries into a table keyed by (path, line_no).

    ``known`` is the log of deliveries merged before, ``existing`` their
    rows.  For each path only the delivery with the latest landed_at (ties:
    larger file_id) keeps rows, so lines an earlier delivery had and the
    later one lacks disappear, and an empty later delivery empties the
    path.  Returns (rows, deliveries log); neither depends on merge order.
    """
    log = deliveries if known is None else known.unionByName(deliveries).distinct()
    current = latest_per_path(log).select("path", "file_id")
    both = rows if existing is None else existing.unionByName(rows)
    kept = both.join(current, ["path", "file_id"], "left_semi").dropDuplicates(["path", "line_no"])
    return kept, log


def upsert_into(spark: SparkSession, table: str, rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into the versioned table at ``table``; return the new version.

    The rows and the delivery log are committed together as the next
    version, so a stopped merge leaves the previous version current.
    """
    version = latest_version(spark, table)
    existing = known = None
    if version is not None:
        existing = read_version(spark, table, version, "rows")
        known = read_version(spark, table, version, "deliveries")
    kept, log = merge_by_path(existing, known, rows, deliveries)
    commit_version(spark, table, kept, deliveries=log)
    return read_current(spark, table)


def upsert_people_rows(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Person rows keyed by path and line, a re-delivered file replacing its rows."""
    table = table or fresh_path(spark, "people-by-path")
    deliveries, rows = deliveries_of(spark, folder)
    out = upsert_into(spark, table, rows, deliveries)
    return out.select("path", "line_no", "file_id", "name", "age", "salary")


# Reference SQL (DuckDB) stating what the jobs above return.
_KEPT = "SELECT p.*, f.batch_id FROM person_records p JOIN source_files f USING (file_id)"
INCREMENTAL_PEOPLE_PROFILE_SQL = (
    f"WITH r AS (SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM ({_KEPT})), "
    "b AS (SELECT DISTINCT batch_id AS upto FROM r) "
    f"SELECT upto AS batch_id, {sql.people_figures()} FROM b JOIN r ON r.batch_id <= b.upto GROUP BY upto"
)
RESTARTABLE_PEOPLE_PROFILE_SQL = f"SELECT {sql.people_figures()} FROM (SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM ({_KEPT}))"
LOAD_PEOPLE_TABLE_SQL = (
    CSV_WITH + f"SELECT f.dataset_id, s.file_id, s.line_no, s.name, {sql.num('s.age')} AS age, "
    f"{sql.num('s.salary')} AS salary FROM scan s JOIN source_files f USING (file_id)"
)
UPSERT_PEOPLE_ROWS_SQL = (
    CSV_WITH + ", cur AS (SELECT path, file_id FROM source_files WHERE file_id IN (SELECT file_id FROM csv_lines) "
    "QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1) "
    "SELECT cur.path, s.line_no, s.file_id, s.name, s.age, s.salary FROM scan s JOIN cur USING (file_id)"
)
