"""Jobs over raw CSV lines: scans, header checks, quarantines and profiles.

Rows come from ``csv_lines`` read as CSV files with a header (see
``sources.csv_text``); each file belongs to the dataset named for it in
``source_files``.  Dataset profiles are over the rows of all the dataset's
files, names concatenated in order of file_id, then line_no.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.plans import reference_sql as sql
from shardprofile.operators.concat import LINES_PER_CHUNK, chunked_summaries, line_block, ordered_concat
from shardprofile.operators.partials import merge_profiles, partial_profiles, regroup
from shardprofile.operators.profile import (
    profile,
    summary_of,
    with_empty_groups,
)
from shardprofile.plans.people import NUMERICS, STRINGS, people_report_column
from shardprofile.sources import csv_text
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import csv_lines, source_files

FILE_ORDER = ("file_id", "line_no")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row of name, age and salary text per data line."""
    return csv_text.scan_lines(csv_lines(spark, folder))


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's cleaned header and whether it is name,age,salary."""
    return csv_text.header_check(csv_lines(spark, folder))


def csv_scan_checked_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the files whose header passes; refused files give no row."""
    return csv_text.scan_checked_lines(csv_lines(spark, folder))


def csv_refused_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files refused for their header, with that header."""
    return csv_text.refused_files(csv_lines(spark, folder))


def csv_irregular_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Data lines with other than three fields, written as a quarantine table."""
    target = out or fresh_path(spark, "irregular-lines")
    return write_table(spark, csv_text.irregular_lines(csv_lines(spark, folder)), target)


def csv_file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each CSV file yields."""
    return csv_text.file_row_counts(csv_lines(spark, folder))


def _file_ids(lines: DataFrame) -> DataFrame:
    return lines.select("file_id").distinct()


def csv_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typed profile of each CSV file; header-only files get the empty profile."""
    lines = csv_lines(spark, folder)
    figures = profile(csv_text.scan_lines(lines), STRINGS, NUMERICS, group_by="file_id")
    return with_empty_groups(_file_ids(lines), figures, ["file_id"], STRINGS, NUMERICS)


def dataset_files(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """(file_id, dataset_id) of the files present in ``lines``."""
    files = source_files(spark, folder).select("file_id", "dataset_id")
    return files.join(_file_ids(lines), "file_id", "left_semi")


def _datasets_of(files: DataFrame) -> DataFrame:
    return files.select("dataset_id").distinct()


def with_dataset(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows tagged with their file's dataset; rows of unknown files drop out."""
    return rows.join(files, "file_id", "inner")


def csv_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read from each dataset's CSV files.

    Lines are counted per file first, so only one row per file meets the
    manifest.
    """
    lines = csv_lines(spark, folder)
    files = dataset_files(spark, folder, lines)
    per_file = csv_text.file_row_counts(lines)
    return per_file.join(files, "file_id").groupBy("dataset_id").agg(
        F.sum("n_rows").cast("bigint").alias("record_count")
    )


def directory_summaries(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset: name_agg, age_agg, salary_agg over ``rows`` in file order.

    All three columns are profiled in one scan, the text built in chunks of
    lines of one file; only the chunk rows meet the manifest.  Datasets
    whose files give no rows get the empty summaries.
    """
    result = chunked_summaries(
        rows, STRINGS, NUMERICS, list(FILE_ORDER), chunk_by=[F.col("file_id"), line_block()],
        group_by=["dataset_id"], mapping=files, mapping_key=["file_id"],
    )
    return with_empty_groups(_datasets_of(files), result, ["dataset_id"], STRINGS, NUMERICS, summaries=True)


def csv_directory_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the three summary strings of its CSV files' rows."""
    lines = csv_lines(spark, folder)
    return directory_summaries(csv_text.scan_lines(lines), dataset_files(spark, folder, lines))


def csv_directory_profile_checked(spark: SparkSession, folder: str) -> DataFrame:
    """As csv_directory_profile, over files whose header passes only."""
    lines = csv_lines(spark, folder)
    return directory_summaries(csv_text.scan_checked_lines(lines), dataset_files(spark, folder, lines))


def csv_directory_profile_by_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """As csv_directory_profile, with fields mapped by each file's header."""
    lines = csv_lines(spark, folder)
    return directory_summaries(csv_text.scan_lines_by_header(lines), dataset_files(spark, folder, lines))


def csv_scan_by_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with fields mapped by each file's own header names."""
    return csv_text.scan_lines_by_header(csv_lines(spark, folder))


def csv_directory_profile_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, typed figures of name, age and salary (no concatenation).

    Rows are folded into per-file partials first; only those meet the
    manifest and are merged per dataset.
    """
    lines = csv_lines(spark, folder)
    files = dataset_files(spark, folder, lines)
    shards = partial_profiles(csv_text.scan_lines(lines), "file_id", STRINGS, NUMERICS)
    figures = merge_profiles(regroup(shards, files, "file_id", "dataset_id"), "dataset_id")
    return with_empty_groups(_datasets_of(files), figures, ["dataset_id"], STRINGS, NUMERICS)


def report_from_partials(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per dataset report built shard by shard.

    Every file is a shard: it gets a partial profile (numeric state and
    distinct names) and its own piece of concatenated text.  Partials are
    merged per dataset, pieces joined in file order; neither step depends on
    how rows were split into shards.
    """
    shards = partial_profiles(rows, "file_id", STRINGS, NUMERICS)
    figures = merge_profiles(regroup(shards, files, "file_id", "dataset_id"), "dataset_id")
    pieces = ordered_concat(rows, "name", ["line_no"], group_by=["file_id"], chunk_by=[line_block()], out="piece")
    text = ordered_concat(with_dataset(pieces, files), "piece", ["file_id"], group_by=["dataset_id"], out="name__text")
    merged = figures.join(text, "dataset_id", "left")
    summaries = merged.select(
        "dataset_id", summary_of("name", "string"), summary_of("age", "numeric"), summary_of("salary", "numeric")
    )
    filled = with_empty_groups(_datasets_of(files), summaries, ["dataset_id"], STRINGS, NUMERICS, summaries=True)
    return filled.select("dataset_id", people_report_column().alias("report"))


def csv_directory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the three-line report merged from per-file partials."""
    lines = csv_lines(spark, folder)
    return report_from_partials(csv_text.scan_lines(lines), dataset_files(spark, folder, lines))


def people_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, one profile over parsed person rows and raw CSV rows.

    Both sources are folded into per-file partial profiles first; the
    partials of both are merged per dataset.  A dataset whose files give no
    rows (header-only CSV files) gets the empty profile.
    """
    from shardprofile.sources.tables import person_records

    records = person_records(spark, folder)
    lines = csv_lines(spark, folder)
    parsed = records.select("file_id", *STRINGS, *NUMERICS)
    raw = csv_text.scan_lines(lines).select("file_id", *STRINGS, *NUMERICS)
    rows = parsed.unionByName(raw)
    files = source_files(spark, folder).select("file_id", "dataset_id")
    shards = partial_profiles(rows, "file_id", STRINGS, NUMERICS)
    figures = merge_profiles(regroup(shards, files, "file_id", "dataset_id"), "dataset_id")
    present = records.select("file_id").unionByName(lines.select("file_id")).distinct()
    groups = files.join(present, "file_id", "left_semi").select("dataset_id").distinct()
    return with_empty_groups(groups, figures, ["dataset_id"], STRINGS, NUMERICS)


def typed_people_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CSV rows of manifest files, age and salary read as numbers."""
    from shardprofile.functions.numbers import parse_number

    lines = csv_lines(spark, folder)
    files = source_files(spark, folder).select("file_id", "dataset_id")
    rows = with_dataset(csv_text.scan_lines(lines), files)
    return rows.select(
        "dataset_id", "file_id", "line_no", "name",
        parse_number(F.col("age")).alias("age"), parse_number(F.col("salary")).alias("salary"),
    )




# Reference SQL (DuckDB) stating what the jobs above return.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'
_UNQUOTE = (
    "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN nullif(replace(substr(x, 2, length(x) - 2), '\"\"', '\"'), '') ELSE nullif(x, '') END"
)
_LINES = "lines AS (SELECT DISTINCT file_id, line_no, regexp_replace(line, '\\r$', '') AS text FROM csv_lines)"
_DATA = (
    f"data AS (SELECT file_id, line_no, text, regexp_extract_all(',' || text, '{_FIELD}', 1) AS raw, "
    f"list_transform(regexp_extract_all(',' || text, '{_FIELD}', 1), lambda x: {_UNQUOTE}) AS f "
    "FROM lines WHERE line_no <> 1 AND text <> '')"
)
_HEADERS = (
    "headers AS (SELECT file_id, max(CASE WHEN line_no = 1 THEN "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') END) AS header FROM csv_lines GROUP BY file_id), "
    "checks AS (SELECT file_id, header, coalesce(lower(header) = 'name,age,salary', false) AS passes FROM headers)"
)
_SCAN = "scan AS (SELECT file_id, line_no, f[1] AS name, f[2] AS age, f[3] AS salary FROM data)"
_HPOS = (
    "hpos AS (SELECT file_id, list_transform(list_transform(regexp_extract_all(',' || "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), "
    f"'{_FIELD}', 1), lambda x: {_UNQUOTE}), lambda y: lower(regexp_replace(coalesce(y, ''), '^\\s+|\\s+$', '', 'g'))) AS h "
    "FROM (SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no = 1)), "
    "byname AS (SELECT d.file_id, d.line_no, "
    "d.f[nullif(list_position(h.h, 'name'), 0)] AS name, d.f[nullif(list_position(h.h, 'age'), 0)] AS age, "
    "d.f[nullif(list_position(h.h, 'salary'), 0)] AS salary FROM data d LEFT JOIN hpos h USING (file_id))"
)
_FILES = "files AS (SELECT file_id, dataset_id FROM source_files WHERE file_id IN (SELECT file_id FROM csv_lines))"
SCAN_WITH = f"WITH {_LINES}, {_DATA}, {_SCAN}, {_HEADERS}, {_HPOS}, {_FILES} "
_WITH = SCAN_WITH


def _typed(source: str) -> str:
    return f"SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM {source}"


def _directory_sql(source: str) -> str:
    figures = (
        f"SELECT dataset_id, {sql.concat('name', 'file_id, line_no')} AS name_text, {sql.people_figures()} "
        f"FROM ({_typed(source)}) JOIN files USING (file_id) GROUP BY dataset_id"
    )
    summaries = (
        f"SELECT dataset_id, {sql.string_summary('name')} AS name_agg, {sql.numeric_summary('age')} AS age_agg, "
        f"{sql.numeric_summary('salary')} AS salary_agg FROM ({figures})"
    )
    empty_name = "'Concatenated:  | Unique Count: 0 | Total Count: 0'"
    empty_num = "'Sum: 0.00 | Avg: 0.00 | Min: null | Max: null | Count: 0'"
    return (
        _WITH + f"SELECT d.dataset_id, coalesce(s.name_agg, {empty_name}) AS name_agg, "
        f"coalesce(s.age_agg, {empty_num}) AS age_agg, coalesce(s.salary_agg, {empty_num}) AS salary_agg "
        f"FROM (SELECT DISTINCT dataset_id FROM files) d LEFT JOIN ({summaries}) s USING (dataset_id)"
    )


def _filled_typed(keys_sql: str, key: str, figures_sql: str) -> str:
    cols = ", ".join(
        ["coalesce(s.name_unique_count, 0)::BIGINT AS name_unique_count",
         "coalesce(s.name_total_count, 0)::BIGINT AS name_total_count"]
        + [
            f"coalesce(s.{c}_sum, 0.0) AS {c}_sum, coalesce(s.{c}_avg, 0.0) AS {c}_avg, s.{c}_min, s.{c}_max, "
            f"coalesce(s.{c}_count, 0)::BIGINT AS {c}_count"
            for c in NUMERICS
        ]
    )
    return f"SELECT k.{key}, {cols} FROM ({keys_sql}) k LEFT JOIN ({figures_sql}) s USING ({key})"


CSV_SCAN_SQL = _WITH + "SELECT * FROM scan"
CSV_HEADER_CHECK_SQL = _WITH + "SELECT * FROM checks"
CSV_REFUSED_FILES_SQL = _WITH + "SELECT file_id, header FROM checks WHERE NOT passes"
CSV_SCAN_CHECKED_HEADERS_SQL = _WITH + "SELECT * FROM scan WHERE file_id IN (SELECT file_id FROM checks WHERE passes)"
CSV_IRREGULAR_LINES_SQL = (
    _WITH + "SELECT file_id, line_no, len(raw)::BIGINT AS n_fields, text AS line FROM data WHERE len(raw) <> 3"
)
CSV_FILE_ROW_COUNTS_SQL = (
    _WITH + "SELECT file_id, count(*) FILTER (WHERE line_no <> 1 AND text <> '')::BIGINT AS n_rows "
    "FROM lines GROUP BY file_id"
)
CSV_FILE_PROFILES_SQL = _WITH + _filled_typed(
    "SELECT DISTINCT file_id FROM csv_lines", "file_id",
    f"SELECT file_id, {sql.people_figures()} FROM ({_typed('scan')}) GROUP BY file_id",
)
CSV_RECORD_COUNT_SQL = (
    _WITH + "SELECT f.dataset_id, count(s.file_id)::BIGINT AS record_count FROM files f "
    "LEFT JOIN scan s USING (file_id) GROUP BY f.dataset_id"
)
CSV_DIRECTORY_PROFILE_SQL = _directory_sql("scan")
CSV_DIRECTORY_PROFILE_CHECKED_SQL = _directory_sql("(SELECT * FROM scan WHERE file_id IN (SELECT file_id FROM checks WHERE passes))")
CSV_DIRECTORY_PROFILE_BY_HEADER_NAMES_SQL = _directory_sql("byname")
CSV_SCAN_BY_HEADER_NAMES_SQL = _WITH + "SELECT * FROM byname"
CSV_DIRECTORY_PROFILE_TYPED_SQL = _WITH + _filled_typed(
    "SELECT DISTINCT dataset_id FROM files", "dataset_id",
    f"SELECT dataset_id, {sql.people_figures()} FROM ({_typed('scan')}) JOIN files USING (file_id) GROUP BY dataset_id",
)
CSV_DIRECTORY_REPORT_SQL = (
    "SELECT dataset_id, 'Name aggregation: ' || name_agg || chr(10) || 'Age aggregation: ' || age_agg || chr(10) || "
    f"'Salary aggregation: ' || salary_agg AS report FROM ({CSV_DIRECTORY_PROFILE_SQL})"
)
PEOPLE_DATASET_PROFILE_SQL = _WITH + _filled_typed(
    "SELECT DISTINCT dataset_id FROM source_files WHERE file_id IN "
    "(SELECT file_id FROM person_records UNION SELECT file_id FROM csv_lines)",
    "dataset_id",
    f"SELECT dataset_id, {sql.people_figures()} FROM ("
    + _typed("(SELECT file_id, name, age, salary FROM person_records UNION ALL SELECT file_id, name, age, salary FROM scan)")
    + ") JOIN (SELECT file_id, dataset_id FROM source_files) USING (file_id) GROUP BY dataset_id",
)


def folder_rows(spark: SparkSession, root: str, check_headers: bool = False) -> DataFrame:
    """Rows of a CSV landing folder laid out as dataset_id=D/file_id=F/*.csv."""
    from shardprofile.sources.csv_files import read_csv_folder_lines

    return read_csv_folder_lines(spark, root, check_headers=check_headers)


def folder_refused_files(spark: SparkSession, root: str) -> DataFrame:
    """(dataset_id, file_id, header) of the files of a CSV landing folder that a checked read refuses."""
    from shardprofile.sources.csv_files import file_headers, folder_lines

    lines = folder_lines(spark, root)
    files = lines.select("dataset_id", "file_id", "__file").distinct()
    return files.join(file_headers(lines).where("not passes"), "__file").select("dataset_id", "file_id", "header")


def folder_summaries(spark: SparkSession, root: str, groups: DataFrame, check_headers: bool = False) -> DataFrame:
    """Per dataset folder under ``root``: name_agg, age_agg, salary_agg in one scan.

    ``groups`` lists the dataset_ids to report; one whose files hold no data
    rows gets the empty summaries.  With ``check_headers`` only files whose
    header is name,age,salary count.
    """
    rows = folder_rows(spark, root, check_headers)
    order = ["file_id", "__block", "__seq"]
    chunks = [F.col("file_id"), F.col("__block"), F.floor(F.col("__seq") / F.lit(LINES_PER_CHUNK))]
    result = chunked_summaries(rows, STRINGS, NUMERICS, order, chunk_by=chunks, group_by=["dataset_id"])
    return with_empty_groups(groups, result, ["dataset_id"], STRINGS, NUMERICS, summaries=True)


def folder_report(spark: SparkSession, root: str, groups: DataFrame) -> DataFrame:
    """Per dataset folder: the three-line report merged from per-file partials."""
    rows = folder_rows(spark, root)
    files = rows.select("file_id", "dataset_id").distinct()
    shards = partial_profiles(rows, "file_id", STRINGS, NUMERICS)
    figures = merge_profiles(regroup(shards, files, "file_id", "dataset_id"), "dataset_id")
    chunks = [F.col("__block"), F.floor(F.col("__seq") / F.lit(LINES_PER_CHUNK))]
    pieces = ordered_concat(
        rows, "name", ["__block", "__seq"], group_by=["file_id", "dataset_id"], chunk_by=chunks, out="piece"
    )
    text = ordered_concat(pieces, "piece", ["file_id"], group_by=["dataset_id"], out="name__text")
    summaries = figures.join(text, "dataset_id", "left").select(
        "dataset_id", summary_of("name", "string"), summary_of("age", "numeric"), summary_of("salary", "numeric")
    )
    filled = with_empty_groups(groups, summaries, ["dataset_id"], STRINGS, NUMERICS, summaries=True)
    return filled.select("dataset_id", people_report_column().alias("report"))


def folder_typed_profiles(spark: SparkSession, root: str, groups: DataFrame) -> DataFrame:
    """Per dataset folder: typed figures of name, age and salary."""
    figures = profile(folder_rows(spark, root), STRINGS, NUMERICS, group_by="dataset_id")
    return with_empty_groups(groups, figures, ["dataset_id"], STRINGS, NUMERICS)


def folder_record_counts(spark: SparkSession, root: str, groups: DataFrame) -> DataFrame:
    """Per dataset folder: rows read, rows full of nulls included."""
    counts = folder_rows(spark, root).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("record_count"))
    joined = groups.select("dataset_id").join(counts, "dataset_id", "left")
    return joined.select("dataset_id", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"))


def csv_scan_first_header_names(spark: SparkSession, root: str) -> DataFrame:
    """A plain header-based read of the CSV folder ``root`` (see ``folder_scan_by_first_header``)."""
    return folder_scan_by_first_header(spark, root)


def folder_scan_by_first_header(spark: SparkSession, root: str) -> DataFrame:
    """A plain header-based read of the folder: column names from one file's header."""
    from shardprofile.sources.csv_files import read_csv_folder

    return read_csv_folder(spark, root, columns=None)


def csv_folder_profile(spark: SparkSession, path: str) -> DataFrame:
    """name_agg, age_agg, salary_agg and record_count of a plain folder of CSV files."""
    from shardprofile.sources.csv_files import read_csv_folder_lines

    rows = read_csv_folder_lines(spark, path)
    chunks = [F.col("__file"), F.col("__block"), F.floor(F.col("__seq") / F.lit(LINES_PER_CHUNK))]
    summaries = chunked_summaries(rows, STRINGS, NUMERICS, ["__file", "__block", "__seq"], chunk_by=chunks)
    return summaries.withColumn("record_count", F.lit(rows.count()).cast("bigint"))
