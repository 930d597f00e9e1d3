"""What the columns of the long-form datasets hold, for people who are new to them.

The jobs count each column's distinct values once and derive everything from
these counts: frequent texts, quartiles, outliers and usual formats.  Datasets,
rows and values are those of ``plans.datasets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardprofile.functions.numbers import number_kind, parse_number, trimmed
from shardprofile.operators.quantiles import exact_quantiles, most_frequent
from shardprofile.plans import reference_sql as sql
from shardprofile.plans.datasets import _WITH, COLUMN_KEYS, _scoped, listed_values
from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import field_cells, source_files

KEYS = ["dataset_id", *COLUMN_KEYS]
QUARTILES = {"quartile_1": 25, "median": 50, "quartile_3": 75}
MOST_COMMON = 10
OUTLIER_REACH = 3.0


def dataset_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed column: missing values, most frequent texts, median and quartiles.

    Columns of datasets without rows have a missing_count of 0, an empty list of
    texts or null quartiles.
    """
    listed, cells = _scoped(spark, folder)
    values = listed_values(cells, listed)
    counted = values.groupBy(*KEYS, F.col("raw_value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("nth") == 0).alias("n_rows")
    )
    counted = write_table(spark, counted, fresh_path(spark, "column-values"))
    missing = counted.where("value is null").groupBy(*KEYS).agg(F.sum("n_rows").alias("missing_count"))
    texts = most_frequent(counted.where("kind = 'string' and value is not null"), KEYS, MOST_COMMON, "common_values")
    numbers = counted.where("kind = 'numeric'").select(*KEYS, parse_number(F.col("value")).alias("value"), "n")
    quartiles = exact_quantiles(numbers.where("value is not null and not isnan(value)"), KEYS, QUARTILES)
    every = listed.select(*KEYS).distinct()
    for part in (missing, texts, quartiles):
        every = every.join(part, KEYS, "left")
    is_text = F.col("kind") == "string"
    return every.select(
        *KEYS, F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        F.when(is_text, F.coalesce("common_values", F.array().cast("array<string>"))).alias("common_values"), *QUARTILES,
    )


def numeric_outliers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Numbers far outside their column, written as a table of their own (``out``, a fresh folder by default).

    The limits lie three times the distance between the quartiles below the first
    and above the third, over the finite numbers of all files.  Infinities are
    always outliers.
    """
    listed, cells = _scoped(spark, folder)
    values = listed_values(cells, listed)
    numbers = values.where("kind = 'numeric'").select(
        "dataset_id", "file_id", "line_no", "column_name", parse_number(F.col("raw_value")).alias("value")
    ).where("value is not null and not isnan(value)")
    keys, finite = ["dataset_id", "column_name"], F.abs("value") < float("inf")
    counted = numbers.where(finite).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    reach = OUTLIER_REACH * (F.col("quartile_3") - F.col("quartile_1"))
    limits = exact_quantiles(counted, keys, {k: QUARTILES[k] for k in ("quartile_1", "quartile_3")}).select(
        *keys, (F.col("quartile_1") - reach).alias("lower_limit"), (F.col("quartile_3") + reach).alias("upper_limit")
    )
    outside = ~finite | (F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))
    found = numbers.join(limits, keys, "left").where(outside)
    found = found.select("dataset_id", "file_id", "line_no", "column_name", "value", "lower_limit", "upper_limit")
    return write_table(spark, found, out or fresh_path(spark, "numeric-outliers"))


def value_format(text):
    """``text`` with runs of upper-case letters as A, of other letters as a, and each digit as 9."""
    marked = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+", "a")
    return F.regexp_replace(marked, r"\p{Nd}", "9")


def column_formats(spark: SparkSession, folder: str) -> DataFrame:
    """The formats of each listed text column's values, such as A-99999, with row counts and an example."""
    listed, cells = _scoped(spark, folder)
    values = listed_values(cells, listed)
    texts = values.where("kind = 'string' and raw_value is not null")
    counted = texts.groupBy("dataset_id", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("dataset_id", "column_name", value_format(F.col("raw_value")).alias("format")).agg(
        F.sum("n").alias("n_rows"), F.min("raw_value").alias("example")
    )


def catalogue_draft(spark: SparkSession, folder: str) -> DataFrame:
    """Text and number columns of each long-form dataset, judged by the values in its files.

    A column is numeric when more than half of its present values are numbers.
    Names that differ in case only are one column, in lower case.  Only whether a
    cell is present and a number is shuffled, never its text.
    """
    t = trimmed(F.col("raw_value"))
    cells = field_cells(spark, folder).select(
        "file_id", "line_no", "column_name", F.coalesce(F.length(t) > 0, F.lit(False)).cast("int").alias("present"),
        F.coalesce(number_kind(t) > 0, F.lit(False)).cast("int").alias("number"),
    ).dropDuplicates(["file_id", "line_no", "column_name"])
    per_file = cells.groupBy("file_id", F.lower("column_name").alias("name")).agg(F.sum("present").alias("present"), F.sum("number").alias("number"))
    columns = per_file.join(source_files(spark, folder).select("file_id", "dataset_id"), "file_id").groupBy("dataset_id", "name").agg(
        (F.sum("number") * 2 > F.sum("present")).alias("numeric")
    )

    def names(numeric: bool):
        return F.sort_array(F.collect_list(F.when(F.col("numeric") == numeric, F.col("name"))))

    return columns.groupBy("dataset_id").agg(names(False).alias("string_columns"), names(True).alias("numeric_columns"))


# Reference SQL (DuckDB) stating what the jobs above return.
_NUMBERS = f"numbers AS (SELECT *, {sql.num('v')} AS x FROM vals WHERE kind = 'numeric')"


def _quartile(percent: int, source: str, where: str) -> str:
    return (
        f"(SELECT min(x) FROM (SELECT x, row_number() OVER (ORDER BY x) AS r, count(*) OVER () AS n FROM {source} q "
        f"WHERE q.dataset_id = l.dataset_id AND q.column_name = l.column_name AND {where}) WHERE r * 100 >= n * {percent})"
    )


DATASET_DICTIONARY_SQL = (
    _WITH + f", {_NUMBERS}, texts AS (SELECT *, row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY n DESC, v) AS place "
    "FROM (SELECT dataset_id, column_name, v, count(*) AS n FROM vals WHERE kind = 'string' AND v IS NOT NULL GROUP BY ALL)) "
    "SELECT l.dataset_id, l.column_name, l.kind, (SELECT count(*) FROM vals m WHERE m.dataset_id = l.dataset_id "
    "AND m.column_name = l.column_name AND m.kind = l.kind AND v IS NULL)::BIGINT AS missing_count, "
    "CASE WHEN l.kind = 'string' THEN coalesce((SELECT list(v ORDER BY place) FROM texts t WHERE t.dataset_id = l.dataset_id "
    "AND t.column_name = l.column_name AND place <= 10), []) END AS common_values, "
    + ", ".join(
        f"CASE WHEN l.kind = 'numeric' THEN {_quartile(p, 'numbers', 'x IS NOT NULL AND NOT isnan(x)')} END AS {name}"
        for name, p in QUARTILES.items()
    )
    + " FROM (SELECT DISTINCT dataset_id, column_name, kind FROM listed) l"
)
NUMERIC_OUTLIERS_SQL = (
    _WITH + f", {_NUMBERS}, limits AS (SELECT dataset_id, column_name, q1 - 3 * (q3 - q1) AS lower_limit, "
    "q3 + 3 * (q3 - q1) AS upper_limit FROM (SELECT l.*, "
    f"{_quartile(25, 'numbers', 'isfinite(x)')} AS q1, {_quartile(75, 'numbers', 'isfinite(x)')} AS q3 "
    "FROM (SELECT DISTINCT dataset_id, column_name FROM listed WHERE kind = 'numeric') l)) "
    "SELECT dataset_id, file_id, line_no, column_name, x AS value, lower_limit, upper_limit FROM numbers "
    "JOIN limits USING (dataset_id, column_name) WHERE isinf(x) OR (isfinite(x) AND (x < lower_limit OR x > upper_limit))"
)
COLUMN_FORMATS_SQL = (
    _WITH + "SELECT dataset_id, column_name, regexp_replace(regexp_replace(regexp_replace(v, '\\p{Lu}+', 'A', 'g'), "
    "'[\\p{Ll}\\p{Lt}\\p{Lm}\\p{Lo}]+', 'a', 'g'), '\\p{Nd}', '9', 'g') AS format, count(*)::BIGINT AS n_rows, "
    "min(v) AS example FROM vals WHERE kind = 'string' AND v IS NOT NULL GROUP BY ALL"
)
CATALOGUE_DRAFT_SQL = (
    "WITH cells AS (SELECT DISTINCT c.*, f.dataset_id FROM field_cells c JOIN source_files f USING (file_id)), "
    "found AS (SELECT dataset_id, lower(column_name) AS name, "
    f"2 * count({sql.num('raw_value')}) > count(*) FILTER (WHERE length({sql.trim('raw_value')}) > 0) AS is_numeric "
    "FROM cells GROUP BY ALL) SELECT dataset_id, coalesce(list(name ORDER BY name) FILTER (WHERE NOT is_numeric), []) AS string_columns, "
    "coalesce(list(name ORDER BY name) FILTER (WHERE is_numeric), []) AS numeric_columns FROM found GROUP BY dataset_id"
)
