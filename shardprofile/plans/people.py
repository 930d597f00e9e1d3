"""Profiles of person records: rows already read from CSV, all fields text.

Every job takes the Spark session and the folder holding the landing tables.
``name`` is profiled as text; ``age`` and ``salary`` as numbers read from
their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions import render
from shardprofile.functions.numbers import is_bad_number_text, parse_number, require_numbers, with_number_parts
from shardprofile.operators.aggregates import finish_numeric, numeric_state, state_columns, string_counts
from shardprofile.operators.concat import chunked_summaries, line_block, ordered_concat
from shardprofile.operators.exact_sums import exact_sums
from shardprofile.operators.partials import PartialProfiles, merge_profiles, partial_profiles, regroup
from shardprofile.operators.profile import profile, record_count
from shardprofile.plans import reference_sql as sql
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import person_records, source_files

STRINGS = ("name",)
NUMERICS = ("age", "salary")
ROW_ORDER = ("file_id", "line_no", "record_id")
REPORT_LABELS = ("name", "age", "salary")


def people_figures(df: DataFrame, group_by=None, specials: str = "propagate") -> DataFrame:
    """Typed figures of name, age and salary, globally or per group."""
    return profile(df, STRINGS, NUMERICS, group_by=group_by, specials=specials)


def people_report_column(prefix: str = "") -> F.Column:
    """The three-line labelled report from the *_agg columns."""
    return render.report([(n, F.col(f"{prefix}{n}_agg")) for n in REPORT_LABELS])


def people_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: exact name counts and numeric figures of age and salary."""
    return people_figures(person_records(spark, folder))


def people_profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """One row of three summary strings, names in file, line and record order.

    The concatenation is built in chunks of lines of one file, so no task
    sorts more than a chunk of raw rows.
    """
    return chunked_summaries(
        person_records(spark, folder), STRINGS, NUMERICS, list(ROW_ORDER),
        chunk_by=[F.col("file_id"), line_block()],
    )


def people_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the three-line labelled report."""
    return people_profile_text(spark, folder).select(people_report_column().alias("report"))


def people_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of person rows read, repeats and all-null rows included."""
    return record_count(person_records(spark, folder))


def name_unique_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct names; null is one value of its own."""
    df = person_records(spark, folder)
    return profile(df, STRINGS).select("name_unique_count")


def numeric_parse(spark: SparkSession, folder: str) -> DataFrame:
    """age and salary read as numbers, one row per distinct record."""
    df = person_records(spark, folder).dropDuplicates(["record_id"])
    return df.select(
        "record_id",
        parse_number(F.col("age")).alias("age_value"),
        parse_number(F.col("salary")).alias("salary_value"),
    )


def people_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """As people_profile, with sums that never depend on partitioning.

    Each number counts with the exact value of its text, and sums and averages
    are rounded once to a double.  A column holding NaN or infinity has neither.
    """
    return exact_people_figures(person_records(spark, folder))


def exact_people_figures(records: DataFrame) -> DataFrame:
    """``people_figures`` with sums and averages of ``exact_sums``."""
    figures = people_figures(records, specials="null")
    sums = exact_sums(records, NUMERICS).select(F.struct("column", "sum", "avg").alias("exact"))
    gathered = sums.agg(F.collect_list("exact").alias("exact"))  # one entry per column
    both = figures.unionByName(gathered, allowMissingColumns=True)
    joined = both.agg(*(F.first(c, ignorenulls=True).alias(c) for c in both.columns))

    def exact(name: str, figure: str):
        found = F.get(F.filter("exact", lambda e: e["column"] == name), 0)[figure]
        return F.when(F.col(f"{name}_{figure}").isNotNull(), F.coalesce(found, F.lit(0.0))).alias(f"{name}_{figure}")

    return joined.select(*(
        exact(*c.rsplit("_", 1)) if c.rsplit("_", 1)[-1] in ("sum", "avg") else F.col(c) for c in figures.columns
    ))


def dedup_people_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile after dropping repeated deliveries of the same record_id."""
    return people_figures(person_records(spark, folder).dropDuplicates(["record_id"]))


def people_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """One typed profile per file_id."""
    return people_figures(person_records(spark, folder), group_by="file_id")


def merge_file_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each file, then merge the per-file partials into one row."""
    per_file = partial_profiles(person_records(spark, folder), "file_id", STRINGS, NUMERICS)
    return merge_profiles(per_file)


def profile_by_file_attribute(spark: SparkSession, folder: str, key: str, attribute: F.Column) -> DataFrame:
    """Profile per attribute of the source file (batch, landing day, folder).

    Rows are first folded into one partial profile per file on the map side;
    only those partials are joined to the file manifest and merged, so the
    large person table is never shuffled whole and a huge file costs no
    more than a small one after its partial aggregation.
    """
    per_file = partial_profiles(person_records(spark, folder), "file_id", STRINGS, NUMERICS)
    mapping = source_files(spark, folder).select("file_id", attribute.alias(key))
    return merge_profiles(regroup(per_file, mapping, "file_id", key), key)


def people_profile_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per landing batch of the rows' files."""
    return profile_by_file_attribute(spark, folder, "batch_id", F.col("batch_id"))


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per UTC day on which the rows' files landed."""
    return profile_by_file_attribute(spark, folder, "land_date", utc_date(F.col("landed_at")))


def storage_folder(path: F.Column) -> F.Column:
    """A path up to, not including, its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def folder_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per storage folder of the rows' files."""
    return profile_by_file_attribute(spark, folder, "folder", storage_folder(F.col("path")))


def people_concat_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's names joined with ', ' in line order."""
    return ordered_concat(
        person_records(spark, folder), "name", ["line_no", "record_id"],
        group_by=["file_id"], chunk_by=[line_block()], out="names",
    )


def file_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's three summary strings, as if the file were profiled alone."""
    return chunked_summaries(
        person_records(spark, folder), STRINGS, NUMERICS, ["line_no", "record_id"],
        chunk_by=[line_block()], group_by=["file_id"],
    )


def distinct_names_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names of each file with their row counts."""
    return person_records(spark, folder).groupBy("file_id", "name").agg(F.count(F.lit(1)).alias("n_rows"))


def invalid_numeric_fields(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """age or salary text that is present but no number, once per record.

    The quarantine is written as its own table (under ``out``, by default a
    fresh folder under the session's checkpoint folder) and returned.
    """
    target = out or fresh_path(spark, "invalid-numeric-fields")
    return write_table(spark, bad_number_fields(person_records(spark, folder)), target)


def bad_number_fields(df: DataFrame) -> DataFrame:
    """Quarantine rows (record_id, file_id, line_no, column_name, raw_value).

    The filter runs before anything is shuffled; only bad fields are
    de-duplicated by record.
    """
    suspects = df.where(is_bad_number_text(F.col("age")) | is_bad_number_text(F.col("salary")))
    long = suspects.unpivot(["record_id", "file_id", "line_no"], list(NUMERICS), "column_name", "raw_value")
    return long.where(is_bad_number_text(F.col("raw_value"))).dropDuplicates(["record_id", "column_name"])


def strict_people_profile(spark: SparkSession, folder: str) -> DataFrame:
    """people_profile, failing on the first age or salary that is no number."""
    df = person_records(spark, folder).select("record_id", *STRINGS, *NUMERICS)
    return people_figures(require_numbers(df, NUMERICS, row_key="record_id"))


def people_text_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spellings and row count of every person column, as text."""
    df = person_records(spark, folder).select(*STRINGS, *NUMERICS)
    long = df.unpivot([], [*STRINGS, *NUMERICS], "column_name", "value")
    return long.groupBy("column_name").agg(*string_counts(F.col("value"), "v")).select(
        "column_name", F.col("v_unique_count").alias("unique_count"), F.col("v_total_count").alias("total_count")
    )


def partition_partial_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One mergeable partial profile per engine partition of the scan.

    Each row carries the partition's figures, its numeric state and its
    distinct names (an array bounded by the partition's size), which are
    exactly what a merge of partitions needs.
    """
    scan = person_records(spark, folder)
    df = with_number_parts(scan.withColumn("partition_id", F.spark_partition_id()), NUMERICS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for n in NUMERICS:
        aggs += numeric_state(df, n)
    aggs += [
        F.array_sort(F.collect_set("name")).alias("name_values"),
        F.coalesce(F.max(F.col("name").isNull()), F.lit(False)).alias("name_has_null"),
    ]
    states = df.groupBy("partition_id").agg(*aggs)
    return states.select(
        "partition_id",
        (F.size("name_values") + F.col("name_has_null").cast("int")).cast("bigint").alias("name_unique_count"),
        F.col("rows").alias("name_total_count"),
        *[c for n in NUMERICS for c in finish_numeric(n)],
        "name_values",
        "name_has_null",
        *[c for n in NUMERICS for c in state_columns(n)],
    )


# Reference SQL (DuckDB) stating what the jobs above return.
_TYPED = f"SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM person_records"
_TYPED_DEDUP = (
    f"SELECT *, {sql.typed_inputs(list(NUMERICS))} FROM "
    "(SELECT * FROM person_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"
)
_BY_FILE_ATTR = (
    "SELECT {key}, " + sql.people_figures() + " FROM (SELECT *, " + sql.typed_inputs(list(NUMERICS))
    + " FROM (SELECT p.*, {attr} AS {key} FROM person_records p JOIN source_files f USING (file_id))) GROUP BY {key}"
)
_TEXT_FIGURES = (
    f"SELECT {sql.concat('name', 'file_id, line_no, record_id')} AS name_text, {sql.people_figures()} FROM ({_TYPED})"
)

PEOPLE_PROFILE_SQL = f"SELECT {sql.people_figures()} FROM ({_TYPED})"
PEOPLE_PROFILE_EXACT_SQL = (
    f"SELECT {sql.string_figures('name')}, {sql.numeric_figures('age', 'null')}, "
    f"{sql.numeric_figures('salary', 'null')} FROM ({_TYPED})"
)
DEDUP_PEOPLE_PROFILE_SQL = f"SELECT {sql.people_figures()} FROM ({_TYPED_DEDUP})"
PEOPLE_PROFILE_BY_FILE_SQL = f"SELECT file_id, {sql.people_figures()} FROM ({_TYPED}) GROUP BY file_id"
MERGE_FILE_PROFILES_SQL = PEOPLE_PROFILE_SQL
MERGE_PARTITION_PROFILES_SQL = PEOPLE_PROFILE_SQL
PEOPLE_PROFILE_BY_BATCH_SQL = _BY_FILE_ATTR.format(key="batch_id", attr="f.batch_id")
DAILY_LANDING_PROFILE_SQL = _BY_FILE_ATTR.format(key="land_date", attr="(f.landed_at AT TIME ZONE 'UTC')::DATE")
FOLDER_PROFILES_SQL = _BY_FILE_ATTR.format(key="folder", attr="regexp_extract(f.path, '^(.*)/[^/]*$', 1)")
PEOPLE_RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS record_count FROM person_records"
NAME_UNIQUE_COUNT_SQL = f"SELECT {sql.unique_count('name')} AS name_unique_count FROM person_records"
NUMERIC_PARSE_SQL = (
    f"SELECT record_id, {sql.num('age')} AS age_value, {sql.num('salary')} AS salary_value "
    "FROM (SELECT * FROM person_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"
)
PEOPLE_PROFILE_TEXT_SQL = (
    f"SELECT {sql.string_summary('name')} AS name_agg, {sql.numeric_summary('age')} AS age_agg, "
    f"{sql.numeric_summary('salary')} AS salary_agg FROM ({_TEXT_FIGURES})"
)
PEOPLE_PROFILE_REPORT_SQL = (
    "SELECT 'Name aggregation: ' || name_agg || chr(10) || 'Age aggregation: ' || age_agg || chr(10) || "
    f"'Salary aggregation: ' || salary_agg AS report FROM ({PEOPLE_PROFILE_TEXT_SQL})"
)
FILE_SUMMARIES_SQL = (
    f"SELECT file_id, {sql.string_summary('name')} AS name_agg, {sql.numeric_summary('age')} AS age_agg, "
    f"{sql.numeric_summary('salary')} AS salary_agg FROM (SELECT file_id, "
    f"{sql.concat('name', 'line_no, record_id')} AS name_text, {sql.people_figures()} FROM ({_TYPED}) GROUP BY file_id)"
)
PEOPLE_CONCAT_BY_FILE_SQL = (
    f"SELECT file_id, {sql.concat('name', 'line_no, record_id')} AS names FROM person_records GROUP BY file_id"
)
DISTINCT_NAMES_BY_FILE_SQL = "SELECT file_id, name, count(*)::BIGINT AS n_rows FROM person_records GROUP BY file_id, name"
INVALID_NUMERIC_FIELDS_SQL = (
    "SELECT DISTINCT record_id, file_id, line_no, column_name, raw_value FROM ("
    "SELECT record_id, file_id, line_no, 'age' AS column_name, age AS raw_value FROM person_records "
    f"WHERE {sql.bad('age')} UNION ALL "
    "SELECT record_id, file_id, line_no, 'salary', salary FROM person_records "
    f"WHERE {sql.bad('salary')})"
)
PEOPLE_TEXT_COLUMN_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {sql.unique_count(c)} AS unique_count, count(*)::BIGINT AS total_count "
    "FROM person_records"
    for c in (*STRINGS, *NUMERICS)
)


def merge_partition_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of all person records merged from per-partition partials.

    Numeric states add and combine; the partitions' distinct names are
    exploded back into rows and counted distinct across partitions, so no
    task ever holds the union of all names in one array.
    """
    partials = partition_partial_profiles(spark, folder)
    states = partials.select("partition_id", F.col("name_total_count").alias("rows"),
                             *[c for n in NUMERICS for c in state_columns(n)])
    names = partials.select("partition_id", F.explode("name_values").alias("value"))
    nulls = partials.where("name_has_null").select("partition_id", F.lit(None).cast("string").alias("value"))
    values = names.unionByName(nulls).select("partition_id", F.lit("name").alias("column"), "value")
    return merge_profiles(PartialProfiles(states, values, ["partition_id"], list(STRINGS), list(NUMERICS)))
