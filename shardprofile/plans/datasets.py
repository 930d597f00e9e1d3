"""Profiles of long-form datasets: cells of CSV files of any shape.

``field_cells`` holds one row per (file, line, column) with the raw text;
``datasets`` lists, per dataset, the columns to profile as text and as
numbers; ``source_files`` maps files to datasets.  A dataset's rows are its
distinct (file_id, line_no); a listed column's value in a row is the cell
whose name equals the listed name ignoring case, null where the row has none.

Typed figures never need the rows pivoted: distinct and numeric figures come
from the matched cells, and a row without a cell adds one null value, which
shows as fewer non-null cells than rows.  Only the concatenated text needs
one value per row and column, including the missing ones.

The profiled datasets are those with no file among the person records or
the raw CSV lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions import render
from shardprofile.functions.numbers import is_bad_number_text, with_number_parts
from shardprofile.operators.aggregates import finish_numeric, merge_numeric_state, numeric_state
from shardprofile.operators.distinct import sketch, sketch_estimate
from shardprofile.operators.profile import ordered_join
from shardprofile.plans import reference_sql as sql
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import csv_lines, datasets, field_cells, person_records, source_files

OUTPUT = ["dataset_id", "column_name", "kind", "total_count", "unique_count", "count", "sum", "avg", "min", "max"]
COLUMN_KEYS = ["column_name", "kind"]


def listed_columns(catalogue: DataFrame) -> DataFrame:
    """(dataset_id, column_name, kind, pos, key): every listed column, key lower-cased."""

    def explode(col: str, kind: str) -> DataFrame:
        return catalogue.select("dataset_id", F.posexplode(col).alias("pos", "column_name")).select(
            "dataset_id", "column_name", F.lit(kind).alias("kind"), "pos", F.lower("column_name").alias("key")
        )

    return explode("string_columns", "string").unionByName(explode("numeric_columns", "numeric"))


def datasets_in_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets none of whose files occur in person_records or csv_lines.

    The catalogue has a fixed handful of rows, so the ids of the datasets in
    scope are computed once and kept as a literal filter; the row tables are
    scanned for that once per job, not once per use.
    """
    used = (
        person_records(spark, folder).select("file_id")
        .unionByName(csv_lines(spark, folder).select("file_id"))
        .distinct()
    )
    busy = source_files(spark, folder).join(used, "file_id", "left_semi").select("dataset_id").distinct()
    catalogue = datasets(spark, folder)
    ids = [r[0] for r in catalogue.join(busy, "dataset_id", "left_anti").select("dataset_id").collect()]
    return catalogue.where(F.col("dataset_id").isin(ids))


def unique_cells(spark: SparkSession, folder: str, cells: DataFrame | None = None) -> DataFrame:
    """Cells with their file's dataset and a lower-cased name key.

    Repeated captures are not removed here: cells of listed columns are
    de-duplicated once matched (``matched_cells``), and row counts use
    distinct (file_id, line_no), so unlisted cells and their text are never
    shuffled for de-duplication.
    """
    if cells is None:
        cells = field_cells(spark, folder)
    files = source_files(spark, folder).select("file_id", "dataset_id")
    return cells.join(files, "file_id").withColumn("key", F.lower("column_name"))


def matched_cells(cells: DataFrame, listed: DataFrame) -> DataFrame:
    """Cells of listed columns once each, named as listed, with kind and position."""
    lst = listed.select("dataset_id", "key", F.col("column_name").alias("listed_name"), "kind", "pos").distinct()
    matched = cells.join(lst, ["dataset_id", "key"]).dropDuplicates(["file_id", "line_no", "column_name", "listed_name", "kind"])
    return matched.drop("column_name").withColumnRenamed("listed_name", "column_name")


def listed_values(cells: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per dataset row and listed column, with ``raw_value`` null where it has no cell.

    Cells are gathered into their lines once, which also drops repeated
    captures; every figure and text is derived from these lines.  Text of
    unlisted cells is dropped before the shuffle.  ``nth`` is above 0 for further
    cells of a line whose names differ in case only.
    """
    names = listed.select("dataset_id", "key", F.struct("column_name", "kind").alias("listed"))
    cell = F.struct("listed", "column_name", "raw_value")
    lines = (
        cells.join(names, ["dataset_id", "key"], "left")
        .groupBy("dataset_id", "file_id", "line_no")
        .agg(F.collect_set(F.when(F.col("listed").isNotNull(), cell)).alias("cells"))
    )
    wanted = names.groupBy("dataset_id").agg(F.collect_set("listed").alias("columns"))
    per_column = lines.join(wanted, "dataset_id").withColumn("listed", F.explode("columns"))
    own = F.filter("cells", lambda c: c["listed"] == F.col("listed"))
    return per_column.select("dataset_id", "file_id", "line_no", "listed.*", F.posexplode_outer(own).alias("nth", "cell")).select(
        "dataset_id", "file_id", "line_no", *COLUMN_KEYS, F.coalesce("nth", F.lit(0)).alias("nth"), "cell.raw_value"
    )


def column_partials(values: DataFrame, groups: list[str]) -> DataFrame:
    """Mergeable state per group and listed column.

    Numeric columns have one row with their numeric state, text columns one row
    per distinct ``text`` (null included), as distinct counts do not add up.
    """
    is_text = F.col("kind") == "string"
    parts = with_number_parts(
        values.withColumns({"text": F.when(is_text, F.col("raw_value")), "number": F.when(~is_text, F.col("raw_value"))}), ["number"]
    )
    return parts.groupBy(*groups, *COLUMN_KEYS, "text").agg(
        F.count_if(F.col("nth") == 0).alias("total_count"), *numeric_state(parts, "number", "x")
    )


def merge_columns(partials: DataFrame, groups: list[str]) -> DataFrame:
    """State per group and listed column, merged from partials of the same or finer groups."""
    has_null = F.max(F.col("text").isNull()).cast("int")
    return partials.groupBy(*groups, *COLUMN_KEYS).agg(
        F.sum("total_count").alias("total_count"),
        (F.count_distinct("text") + has_null).alias("unique_count"),
        *merge_numeric_state("x"),
    )


def finish_columns(merged: DataFrame, groups: list[str]) -> DataFrame:
    """Output figures of merged state; a column without any has no rows.

    Text columns get unique_count; numeric columns count, sum, avg, min, max.
    """
    is_text = F.col("kind") == "string"
    s, a, lo, hi, n = finish_numeric("x", "x")
    return merged.select(
        *groups, *COLUMN_KEYS,
        F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
        F.when(is_text, F.coalesce("unique_count", F.lit(0)).cast("bigint")).alias("unique_count"),
        F.when(~is_text, n).alias("count"),
        F.when(~is_text, s).alias("sum"),
        F.when(~is_text, a).alias("avg"),
        F.when(~is_text, lo).alias("min"),
        F.when(~is_text, hi).alias("max"),
    )


def column_profiles(values: DataFrame, targets: DataFrame, groups: list[str]) -> DataFrame:
    """Figures per group and listed column; ``targets`` lists every wanted row."""
    merged = merge_columns(column_partials(values, groups), groups)
    return finish_columns(targets.join(merged, [*groups, *COLUMN_KEYS], "left"), groups)


def _scoped(spark: SparkSession, folder: str, cells: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(listed columns of datasets in scope, unique cells of those datasets)."""
    listed = listed_columns(datasets_in_scope(spark, folder))
    cells = unique_cells(spark, folder, cells).join(listed.select("dataset_id").distinct(), "dataset_id", "left_semi")
    return listed, cells


def dataset_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every listed column of every dataset in scope, also with no rows."""
    return dataset_column_profiles_of(spark, folder, None)


def dataset_column_profiles_of(spark: SparkSession, folder: str, cells: DataFrame | None) -> DataFrame:
    """dataset_column_profiles over the given cells (the folder's by default)."""
    listed, cells = _scoped(spark, folder, cells)
    targets = listed.select("dataset_id", *COLUMN_KEYS)
    return column_profiles(listed_values(cells, listed), targets, ["dataset_id"]).select(*OUTPUT)


def file_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per file and listed column, the mergeable partials of the above."""
    listed, cells = _scoped(spark, folder)
    groups = ["file_id", "dataset_id"]
    values = listed_values(cells, listed)
    merged = merge_columns(column_partials(values, groups), groups)
    return finish_columns(merged, groups).select("file_id", *OUTPUT)


def dataset_column_profiles_by_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Figures of every listed column per landing batch of the dataset's files.

    The batches' mergeable state, with the distinct texts of each, is written to
    ``out`` (a fresh folder by default); ``merge_columns`` folds any set of
    batches in it into one profile.
    """
    listed, cells = _scoped(spark, folder)
    per_file = column_partials(listed_values(cells, listed), ["file_id", "dataset_id"])
    groups = ["dataset_id", "batch_id"]
    per_batch = (
        per_file.join(source_files(spark, folder).select("file_id", "batch_id"), "file_id")
        .groupBy(*groups, *COLUMN_KEYS, "text")
        .agg(F.sum("total_count").alias("total_count"), *merge_numeric_state("x"))
    )
    written = write_table(spark, per_batch, out or fresh_path(spark, "batch-columns"))
    return finish_columns(merge_columns(written, groups), groups)


def merge_file_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-dataset column figures merged from per-file partial state.

    Counts and sums add, extremes combine, distinct counts are taken over
    the union of the files' distinct values, and the average is the merged
    sum over the merged count.
    """
    listed, cells = _scoped(spark, folder)
    per_file = column_partials(listed_values(cells, listed), ["file_id", "dataset_id"])
    merged = merge_columns(per_file, ["dataset_id"])
    targets = listed.select("dataset_id", *COLUMN_KEYS)
    return finish_columns(targets.join(merged, ["dataset_id", *COLUMN_KEYS], "left"), ["dataset_id"]).select(*OUTPUT)


def column_texts(values: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Concatenated text of every listed text column per dataset.

    Values are in file and line order when the dataset's order column is
    line_no, else sorted by value with nulls last.  They are range-partitioned
    in that order, ties by file and line, so a frequent value or a large dataset
    spans many tasks.  Each joins its range into one piece per column; the final
    step only joins the pieces.
    """
    by_line = F.coalesce(F.col("order_column") == "line_no", F.lit(False))
    v = F.col("raw_value")
    place = F.struct(
        F.when(by_line, F.col("file_id")).alias("file"), F.when(by_line, F.col("line_no")).alias("line"),
        v.isNull().alias("last"), v.alias("value"), "file_id", "line_no",
    )
    placed = values.where(F.col("kind") == "string").join(catalogue.select("dataset_id", "order_column"), "dataset_id").select(
        "dataset_id", "column_name", place.alias("place")
    )
    pieces = (
        placed.repartitionByRange("dataset_id", "column_name", "place").withColumn("range", F.spark_partition_id())
        .groupBy("dataset_id", "column_name", "range")
        .agg(ordered_join(F.col("place.value"), [F.col("place")]).alias("piece"))
    )
    gathered = F.array_sort(F.collect_list(F.struct("range", "piece")))
    return pieces.groupBy("dataset_id", "column_name").agg(
        F.array_join(F.transform(gathered, lambda e: e["piece"]), ", ").alias("text")
    )


def column_summaries(spark: SparkSession, folder: str, scope: DataFrame | None = None) -> DataFrame:
    """(dataset_id, column_name, kind, summary) of every listed column in scope."""
    scope = scope if scope is not None else datasets_in_scope(spark, folder)
    listed = listed_columns(scope)
    cells = unique_cells(spark, folder).join(scope.select("dataset_id"), "dataset_id", "left_semi")
    values = listed_values(cells, listed)
    figures = column_profiles(values, listed.select("dataset_id", *COLUMN_KEYS), ["dataset_id"])
    texts = column_texts(values, scope)
    joined = figures.join(texts, ["dataset_id", "column_name"], "left")
    summary = F.when(
        F.col("kind") == "string",
        render.string_summary(F.coalesce(F.col("text"), F.lit("")), F.col("unique_count"), F.col("total_count")),
    ).otherwise(render.numeric_summary(F.col("sum"), F.col("avg"), F.col("min"), F.col("max"), F.col("count")))
    return joined.select("dataset_id", "column_name", "kind", summary.alias("summary"))


def dataset_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled report per dataset in scope, a line per listed column.

    Lines of text columns come first, then numeric ones, each in catalogue
    order: the name with its first character upper-cased, ' aggregation: ',
    then the summary.
    """
    scope = datasets_in_scope(spark, folder)
    summaries = column_summaries(spark, folder, scope)
    listed = listed_columns(scope).select("dataset_id", "column_name", "kind", "pos")
    lines = summaries.join(listed, ["dataset_id", "column_name", "kind"]).select(
        "dataset_id",
        F.when(F.col("kind") == "string", 0).otherwise(1).alias("kind_order"),
        "pos",
        F.concat(
            F.upper(F.substring("column_name", 1, 1)), F.substring("column_name", 2, 1 << 30),
            F.lit(render.REPORT_LABEL_SUFFIX), F.col("summary"),
        ).alias("line"),
    )
    gathered = F.array_sort(F.collect_list(F.struct("kind_order", "pos", "line")))
    return lines.groupBy("dataset_id").agg(F.array_join(F.transform(gathered, lambda e: e["line"]), "\n").alias("report"))


def dataset_column_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed column's profile as the summary string."""
    return column_summaries(spark, folder).select("dataset_id", "column_name", "summary")


def approx_dataset_column_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every listed text column in scope."""
    listed, cells = _scoped(spark, folder)
    text = listed.where(F.col("kind") == "string")
    matched = matched_cells(cells, text)
    sketches = matched.groupBy("dataset_id", "column_name").agg(
        sketch(F.col("raw_value")).alias("sk"), F.count("raw_value").alias("nn_count")
    )
    row_keys = cells.select("dataset_id", "file_id", "line_no").distinct()
    rows = row_keys.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("total_count"))
    frame = text.select("dataset_id", "column_name").join(sketches, ["dataset_id", "column_name"], "left").join(
        rows, "dataset_id", "left"
    )
    has_null = F.coalesce(F.col("total_count"), F.lit(0)) > F.coalesce(F.col("nn_count"), F.lit(0))
    estimate = F.when(F.col("sk").isNull(), F.lit(0)).otherwise(sketch_estimate(F.col("sk")))
    return frame.select("dataset_id", "column_name", (estimate + has_null.cast("int")).cast("bigint").alias("unique_estimate"))


def unlisted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns in a dataset's cells that its catalogue entry does not list.

    Counted in two steps (per file, then per dataset) rather than with two
    distinct counts in one aggregation.
    """
    cells = unique_cells(spark, folder)
    listed = listed_columns(datasets(spark, folder)).select("dataset_id", "key")
    unlisted = cells.join(listed, ["dataset_id", "key"], "left_anti")
    per_file = unlisted.select("dataset_id", "key", "file_id", "line_no").distinct().groupBy(
        "dataset_id", "key", "file_id"
    ).agg(F.count(F.lit(1)).alias("cells"))
    return per_file.groupBy("dataset_id", F.col("key").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("cells").cast("bigint").alias("n_cells")
    )


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed column in scope: files carrying it and files of the dataset."""
    listed, cells = _scoped(spark, folder)
    carried = matched_cells(cells, listed).select("dataset_id", "column_name", "file_id").distinct().groupBy(
        "dataset_id", "column_name"
    ).agg(F.count(F.lit(1)).alias("n_files"))
    totals = cells.select("dataset_id", "file_id").distinct().groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_files_total")
    )
    frame = listed.select("dataset_id", "column_name").distinct().join(carried, ["dataset_id", "column_name"], "left").join(
        totals, "dataset_id", "left"
    )
    return frame.select(
        "dataset_id", "column_name",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_files_total", F.lit(0)).cast("bigint").alias("n_files_total"),
    )


def numeric_cell_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cells of numeric listed columns whose text is present but no number.

    The text test runs before the cells meet the manifest, so only suspect
    cells are joined and de-duplicated.  The rejects are written as a
    quarantine table (under ``out``, by default a fresh folder under the
    session's checkpoint folder) and returned.
    """
    target = out or fresh_path(spark, "numeric-cell-rejects")
    return write_table(spark, numeric_rejects(spark, folder), target)


def numeric_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rows numeric_cell_rejects writes."""
    cells = field_cells(spark, folder).where(is_bad_number_text(F.col("raw_value")))
    files = source_files(spark, folder).select("file_id", "dataset_id")
    numeric = listed_columns(datasets(spark, folder)).where(F.col("kind") == "numeric").select("dataset_id", "key").distinct()
    bad = cells.join(files, "file_id").withColumn("key", F.lower("column_name")).join(numeric, ["dataset_id", "key"], "left_semi")
    return bad.select("file_id", "line_no", "column_name", "raw_value").dropDuplicates(["file_id", "line_no", "column_name"])


def dataset_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files and rows of every catalogued dataset across the three row tables.

    Each table is reduced to a row count per file first; only those counts
    meet the manifest.
    """
    from shardprofile.sources import csv_text

    records = person_records(spark, folder).select("file_id", "record_id").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    raw = csv_text.file_row_counts(csv_lines(spark, folder)).select("file_id", F.col("n_rows").alias("n"))
    cells = field_cells(spark, folder).select("file_id", "line_no").distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = records.unionByName(raw).unionByName(cells)
    files = source_files(spark, folder).select("file_id", "dataset_id")
    n_rows = per_file.join(files, "file_id").groupBy("dataset_id").agg(F.sum("n").alias("n_rows"))
    n_files = files.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_files"))
    frame = datasets(spark, folder).select("dataset_id").join(n_files, "dataset_id", "left").join(n_rows, "dataset_id", "left")
    return frame.select(
        "dataset_id",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )



# Reference SQL (DuckDB) stating what the jobs above return.  It pivots every
# row against every listed column of its dataset and left-joins the cell.
_LISTED = (
    "SELECT dataset_id, unnest(string_columns) AS column_name, 'string' AS kind, "
    "generate_subscripts(string_columns, 1) AS pos FROM {src} UNION ALL "
    "SELECT dataset_id, unnest(numeric_columns), 'numeric', generate_subscripts(numeric_columns, 1) FROM {src}"
)
_WITH = (
    "WITH used AS (SELECT file_id FROM person_records UNION SELECT file_id FROM csv_lines), "
    "busy AS (SELECT DISTINCT dataset_id FROM source_files WHERE file_id IN (SELECT file_id FROM used)), "
    "scope AS (SELECT * FROM datasets WHERE dataset_id NOT IN (SELECT dataset_id FROM busy)), "
    f"listed AS ({_LISTED.format(src='scope')}), "
    f"alllisted AS ({_LISTED.format(src='datasets')}), "
    "cells AS (SELECT DISTINCT c.file_id, c.line_no, c.column_name, c.raw_value, f.dataset_id, "
    "lower(c.column_name) AS key FROM field_cells c JOIN source_files f USING (file_id)), "
    "srows AS (SELECT DISTINCT dataset_id, file_id, line_no FROM cells WHERE dataset_id IN (SELECT dataset_id FROM scope)), "
    "vals AS (SELECT r.dataset_id, r.file_id, r.line_no, l.column_name, l.kind, c.raw_value AS v "
    "FROM srows r JOIN listed l USING (dataset_id) LEFT JOIN cells c ON c.dataset_id = r.dataset_id "
    "AND c.file_id = r.file_id AND c.line_no = r.line_no AND c.key = lower(l.column_name)) "
)
_FIG = (
    "count(*)::BIGINT AS total_count, " + sql.unique_count("v") + " AS unique_count, " + sql.numeric_figures("v")
)
_TYPED_VALS = "SELECT *, " + sql.typed_inputs(["v"]) + " FROM vals"
_SELECT_OUT = (
    "CASE WHEN kind = 'string' THEN unique_count END AS unique_count, "
    "CASE WHEN kind = 'numeric' THEN v_count END AS count, CASE WHEN kind = 'numeric' THEN v_sum END AS sum, "
    "CASE WHEN kind = 'numeric' THEN v_avg END AS avg, CASE WHEN kind = 'numeric' THEN v_min END AS min, "
    "CASE WHEN kind = 'numeric' THEN v_max END AS max"
)
DATASET_COLUMN_PROFILES_SQL = (
    _WITH + "SELECT dataset_id, column_name, kind, coalesce(total_count, 0)::BIGINT AS total_count, "
    "CASE WHEN kind = 'string' THEN coalesce(unique_count, 0) END AS unique_count, "
    "CASE WHEN kind = 'numeric' THEN coalesce(v_count, 0) END AS count, "
    "CASE WHEN kind = 'numeric' THEN coalesce(v_sum, 0.0) END AS sum, "
    "CASE WHEN kind = 'numeric' THEN coalesce(v_avg, 0.0) END AS avg, "
    "CASE WHEN kind = 'numeric' THEN v_min END AS min, CASE WHEN kind = 'numeric' THEN v_max END AS max "
    "FROM (SELECT dataset_id, column_name, kind FROM listed) l LEFT JOIN "
    f"(SELECT dataset_id, column_name, kind, {_FIG} FROM ({_TYPED_VALS}) GROUP BY ALL) p "
    "USING (dataset_id, column_name, kind)"
)
MERGE_FILE_COLUMN_PROFILES_SQL = DATASET_COLUMN_PROFILES_SQL
FILE_COLUMN_PROFILES_SQL = (
    _WITH + f"SELECT file_id, dataset_id, column_name, kind, total_count, {_SELECT_OUT} FROM "
    f"(SELECT file_id, dataset_id, column_name, kind, {_FIG} FROM ({_TYPED_VALS}) GROUP BY ALL)"
)
DATASET_COLUMN_PROFILES_BY_BATCH_SQL = (
    _WITH + f"SELECT dataset_id, batch_id, column_name, kind, total_count, {_SELECT_OUT} FROM "
    f"(SELECT dataset_id, batch_id, column_name, kind, {_FIG} FROM ({_TYPED_VALS}) "
    "JOIN (SELECT file_id, batch_id FROM source_files) USING (file_id) GROUP BY ALL)"
)
_ORDER = (
    "(CASE WHEN by_line THEN file_id END), (CASE WHEN by_line THEN line_no END), v IS NULL, v"
)
_SUMMARIES = (
    "summaries AS (SELECT l.dataset_id, l.column_name, l.kind, l.pos, CASE WHEN l.kind = 'string' THEN "
    "coalesce(" + sql.string_summary("s") + ", 'Concatenated:  | Unique Count: 0 | Total Count: 0') ELSE "
    "coalesce(" + sql.numeric_summary("n") + ", 'Sum: 0.00 | Avg: 0.00 | Min: null | Max: null | Count: 0') END AS summary "
    "FROM listed l LEFT JOIN (SELECT dataset_id, column_name, kind, "
    "string_agg(coalesce(v, 'null'), ', ' ORDER BY " + _ORDER + ") AS s_text, "
    + sql.unique_count("v") + " AS s_unique_count, count(*)::BIGINT AS s_total_count, "
    + sql.numeric_figures("v").replace(" AS v_", " AS n_")
    + " FROM (SELECT t.*, coalesce(d.order_column = 'line_no', false) AS by_line FROM (" + _TYPED_VALS + ") t "
    "JOIN datasets d USING (dataset_id)) GROUP BY ALL) p USING (dataset_id, column_name, kind)) "
)
DATASET_COLUMN_SUMMARIES_SQL = _WITH + ", " + _SUMMARIES + "SELECT dataset_id, column_name, summary FROM summaries"
DATASET_REPORTS_SQL = (
    _WITH + ", " + _SUMMARIES + "SELECT dataset_id, string_agg(upper(column_name[1]) || column_name[2:] || "
    "' aggregation: ' || summary, chr(10) ORDER BY (CASE WHEN kind = 'string' THEN 0 ELSE 1 END), pos) AS report "
    "FROM summaries GROUP BY dataset_id"
)
UNLISTED_COLUMNS_SQL = (
    _WITH + "SELECT dataset_id, key AS column_name, count(DISTINCT file_id)::BIGINT AS n_files, "
    "count(DISTINCT (file_id, line_no))::BIGINT AS n_cells FROM cells c WHERE NOT EXISTS "
    "(SELECT 1 FROM alllisted l WHERE l.dataset_id = c.dataset_id AND lower(l.column_name) = c.key) GROUP BY ALL"
)
COLUMN_COVERAGE_SQL = (
    _WITH + "SELECT l.dataset_id, l.column_name, "
    "(SELECT count(DISTINCT c.file_id) FROM cells c WHERE c.dataset_id = l.dataset_id "
    "AND c.key = lower(l.column_name))::BIGINT AS n_files, "
    "(SELECT count(DISTINCT c.file_id) FROM cells c WHERE c.dataset_id = l.dataset_id)::BIGINT AS n_files_total "
    "FROM (SELECT DISTINCT dataset_id, column_name FROM listed) l"
)
NUMERIC_CELL_REJECTS_SQL = (
    _WITH + "SELECT DISTINCT c.file_id, c.line_no, c.column_name, c.raw_value FROM cells c JOIN alllisted l "
    "ON l.dataset_id = c.dataset_id AND lower(l.column_name) = c.key AND l.kind = 'numeric' "
    f"WHERE {sql.bad('c.raw_value')}"
)
DATASET_ROW_COUNTS_SQL = (
    "WITH lines AS (SELECT DISTINCT file_id, line_no, regexp_replace(line, '\\r$', '') AS text FROM csv_lines), "
    "per_file AS (SELECT file_id, count(DISTINCT record_id) AS n FROM person_records GROUP BY file_id UNION ALL "
    "SELECT file_id, count(*) FILTER (WHERE line_no <> 1 AND text <> '') FROM lines GROUP BY file_id UNION ALL "
    "SELECT file_id, count(DISTINCT (file_id, line_no)) FROM field_cells GROUP BY file_id) "
    "SELECT d.dataset_id, (SELECT count(*) FROM source_files f WHERE f.dataset_id = d.dataset_id)::BIGINT AS n_files, "
    "coalesce((SELECT sum(p.n) FROM per_file p JOIN source_files f USING (file_id) "
    "WHERE f.dataset_id = d.dataset_id), 0)::BIGINT AS n_rows FROM datasets d"
)
