"""Profiles kept up to date from streams of rows.

A streaming profile keeps its state as durable tables rather than in the
driver: every micro-batch folds its rows into a partial profile (numeric
state per group, distinct values per group), writes it to a folder of its
own and commits (epoch, folder).  A retried epoch adds a second complete
copy and readers take one copy per epoch, so no batch counts twice and no
folder is ever rewritten; the streaming checkpoint records which input was
consumed.  The current profile is the
merge of all epochs' partials, which equals the profile of all rows however
they were split into micro-batches.

Scans append their rows as they arrive, and readers of the landed table drop
repeated captures; a stream that did so would keep every key it has ever seen
in memory.  Quarantines, whose rows are few, use Spark's own streaming
de-duplication.  Either way a row captured twice counts once even when its
copies arrive in different micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shardprofile.operators.aggregates import finish_numeric, merge_numeric_state
from shardprofile.operators.partials import PartialProfiles, fold_partials, merge_profiles, partial_profiles, regroup
from shardprofile.sources.storage import (
    append_commit,
    committed_rows,
    new_attempt,
    new_folder,
    read_commits,
    write_attempt,
)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``, about ``bytes_per_batch`` per micro-batch.

    Every micro-batch costs a commit and a look at the state kept so far, whatever
    it holds, so its size is set in bytes: many small files share one.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file's name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Stream every Parquet file under ``path``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop; raise if the query failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def write_partials(
    stream: DataFrame,
    state_dir: str,
    checkpoint: str,
    group_by: Sequence[str],
    strings: Sequence[str],
    numerics: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    mapping: DataFrame | None = None,
    mapping_key: str = "file_id",
) -> StreamingQuery:
    """Start a query folding each micro-batch into per-epoch partial profiles.

    With a ``mapping`` the rows carry ``mapping_key`` and the mapping gives their
    group keys.  Rows are profiled by ``mapping_key`` first and only these partial
    profiles meet the mapping, which is shuffled to them: broadcast, it would pass
    through the driver with every micro-batch.

    Each attempt at an epoch writes to a folder of its own and then commits
    (epoch, folder); a retried epoch adds another complete copy rather than
    rewriting the first, and readers take exactly one committed copy per
    epoch.
    """
    keys = list(group_by)

    def fold(batch: DataFrame, epoch: int) -> None:
        rows = prepare(batch) if prepare else batch
        shard = rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
        parts = partial_profiles(shard, ["epoch", *(keys if mapping is None else [mapping_key])], strings, numerics)
        if mapping is not None:
            parts = fold_partials(regroup(parts, mapping.hint("merge"), mapping_key, keys), ["epoch", *keys])
        path = new_folder(f"{state_dir}/epochs")
        parts.states.write.parquet(f"{path}/states")
        if parts.values is not None:
            parts.values.write.parquet(f"{path}/values")
        append_commit(batch.sparkSession, f"{state_dir}/commits", [(epoch, path)], "epoch bigint, path string")

    return stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def committed_epochs(spark: SparkSession, state_dir: str) -> list[str]:
    """One committed folder per epoch (the first by name when an epoch was retried)."""
    commits = read_commits(spark, f"{state_dir}/commits")
    if commits is None:
        return []
    return [r["path"] for r in commits.groupBy("epoch").agg(F.min("path").alias("path")).collect()]


def read_profile(
    spark: SparkSession,
    state_dir: str,
    group_by: Sequence[str],
    strings: Sequence[str],
    numerics: Sequence[str],
    empty_like: DataFrame | None = None,
) -> DataFrame:
    """The current profile: the merge of every epoch's partial profile.

    ``empty_like`` (a batch DataFrame with the stream's columns) gives the
    profile of no rows before the first epoch is committed.
    """
    paths = committed_epochs(spark, state_dir)
    if not paths:
        if empty_like is None:
            raise ValueError(f"no committed epochs under {state_dir}")
        parts = partial_profiles(empty_like.where(F.lit(False)), list(group_by), strings, numerics)
        return merge_profiles(parts, list(group_by) or None)
    states = spark.read.parquet(*[f"{p}/states" for p in paths])
    values = spark.read.parquet(*[f"{p}/values" for p in paths]) if strings else None
    parts = PartialProfiles(states, values, ["epoch", *group_by], list(strings), list(numerics))
    return merge_profiles(parts, list(group_by) or None)


def update_profile_table(
    stream: DataFrame, table: str, checkpoint: str, key: str, strings: Sequence[str], numerics: Sequence[str]
) -> StreamingQuery:
    """Start a query keeping the table of one profile per ``key`` up to date.

    Each micro-batch merges its rows with the stored state of the keys that it
    touches and writes new state for these alone; text values are stored once per
    key.  A micro-batch that comes again after a failure finds itself committed
    and changes nothing.  Read the table with ``read_profile_table``.
    """
    unique = [f"{s}__unique" for s in strings]

    def fold(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        commits = read_commits(spark, f"{table}/commits")
        if commits is not None and not commits.where(F.col("epoch") == epoch).isEmpty():
            return
        parts, attempt = partial_profiles(batch, key, strings, numerics), new_attempt()
        values = parts.values.select(F.col(key).alias("key"), "column", "value")
        if commits is not None:
            known = committed_rows(spark, f"{table}/values", commits)
            same = [values[c].eqNullSafe(known[c]) for c in ("key", "column", "value")]
            values = values.join(known, same, "left_anti")
        values = write_attempt(spark, values, f"{table}/values", attempt)
        added = values.groupBy("key").agg(*[F.count_if(F.col("column") == s).alias(u) for s, u in zip(strings, unique)])
        states = parts.states.withColumnRenamed(key, "key")
        merged = states.unionByName(added, allowMissingColumns=True)
        if commits is not None:
            stored = _latest_states(spark, table, commits)
            touched = states.select(F.col("key").alias("touched"))
            stored = stored.join(touched, F.col("key").eqNullSafe(F.col("touched")), "left_semi")
            merged = merged.unionByName(stored)
        merged = merged.groupBy("key").agg(
            *[F.sum(c).alias(c) for c in ("rows", *unique)], *[a for n in numerics for a in merge_numeric_state(n)]
        )
        write_attempt(spark, merged.withColumn("epoch", F.lit(epoch).cast("bigint")), f"{table}/states", attempt)
        append_commit(spark, f"{table}/commits", [(epoch, attempt)], "epoch bigint, attempt string")

    return stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _latest_states(spark: SparkSession, table: str, commits: DataFrame) -> DataFrame:
    """The newest state of every key of a profile table."""
    states = committed_rows(spark, f"{table}/states", commits)
    newest = F.max_by(F.struct(*[c for c in states.columns if c not in ("key", "epoch")]), "epoch")
    return states.groupBy("key").agg(newest.alias("state")).select("key", "state.*")


def read_profile_table(
    spark: SparkSession, table: str, key: str, strings: Sequence[str], numerics: Sequence[str]
) -> DataFrame | None:
    """The profiles in a table after its last finished micro-batch, None before the first."""
    commits = read_commits(spark, f"{table}/commits")
    if commits is None:
        return None
    counts = [c for s in strings for c in (F.col(f"{s}__unique").alias(f"{s}_unique_count"), F.col("rows").alias(f"{s}_total_count"))]
    return _latest_states(spark, table, commits).select(
        F.col("key").alias(key), *counts, *[c for n in numerics for c in finish_numeric(n)]
    )


def append_rows(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start a query appending the stream's rows to a Parquet table."""
    return (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
