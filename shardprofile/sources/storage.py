"""Where jobs write their tables.

Jobs that persist results (quarantine tables, upserted tables, progress of
restartable runs) write under a folder the caller names.  When the caller
names none, they use the session's checkpoint folder, which on a cluster is
shared storage given by ``spark.checkpoint.dir``.  Only a session with no
such setting, as in local tests, gets a fresh temporary folder of its own;
a session on a cluster without the setting is refused, since a folder on
the driver's machine is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage: jobs that write tables "
            "need one that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def new_folder(base: str) -> str:
    """A folder name under ``base`` that no run has used."""
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def append_commit(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Record commit rows; each append adds files and never rewrites old ones."""
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def read_commits(spark: SparkSession, path: str):
    """The commit rows at ``path``, None before the first commit."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def new_attempt() -> str:
    """A name for one attempt at a step; its rows count once it is committed."""
    return f"a{uuid.uuid4().hex}"


def write_attempt(spark: SparkSession, df, path: str, attempt: str):
    """Write the rows of an attempt into the table at ``path`` and return them."""
    return write_table(spark, df, f"{path}/attempt={attempt}")


def committed_rows(spark: SparkSession, path: str, commits):
    """The rows at ``path`` of all attempts that ``commits`` names."""
    return spark.read.parquet(path).join(commits.select("attempt"), "attempt", "left_semi").drop("attempt")


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Highest committed version of a versioned table, None if it has none."""
    commits = read_commits(spark, f"{table}/_commits")
    return None if commits is None else commits.agg({"version": "max"}).collect()[0][0]


def read_version(spark: SparkSession, table: str, version: int, part: str = "rows"):
    """One part of a committed version of a versioned table."""
    commits = spark.read.parquet(f"{table}/_commits")
    path = commits.where((commits["version"] == version) & (commits["part"] == part)).collect()[0]["path"]
    return spark.read.parquet(path)


def commit_version(spark: SparkSession, table: str, df, **parts) -> int:
    """Write ``df`` (and any further named ``parts``) as the next version of ``table``.

    Every part goes to a folder no run has used; the version becomes
    visible only once its commit rows are written, so a run stopped
    half-way leaves the previous version current, and no earlier folder is
    ever rewritten or removed.
    """
    current = latest_version(spark, table)
    version = 0 if current is None else current + 1
    written = []
    for name, frame in {"rows": df, **parts}.items():
        path = new_folder(f"{table}/{name}")
        frame.write.parquet(path)
        written.append((version, name, path))
    append_commit(spark, f"{table}/_commits", written, "version bigint, part string, path string")
    return version


def read_current(spark: SparkSession, table: str, part: str = "rows"):
    """A part of the current version of a versioned table, None if it has none."""
    version = latest_version(spark, table)
    return None if version is None else read_version(spark, table, version, part)


def write_table(spark: SparkSession, df, path: str):
    """Write ``df`` as a new Parquet table at ``path`` and return the written table.

    The path must not exist yet: a table is never written over.
    """
    df.write.parquet(path)
    return spark.read.parquet(path)
