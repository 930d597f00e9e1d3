"""Raw CSV lines read as files with a header, JVM-side.

The ``csv_lines`` table holds one row per captured line of a CSV file
(file_id, line_no, line).  Reading it as CSV means:

* a line captured twice (same file and line number) counts once;
* one trailing carriage return is removed from every line;
* line 1 of each file is its header and gives no row, nor does an empty line;
* fields split on commas outside double quotes; a quoted field keeps its
  commas, a doubled quote inside it stands for one quote, and its enclosing
  quotes are removed; an empty field, quoted or not, is null; all other
  white space is kept;
* fields 1 to 3 become name, age and salary by position; missing fields are
  null and extra fields are dropped.

Splitting is one regular expression per line (``regexp_extract_all``) and a
``transform`` over the fields, so it stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.functions.numbers import trimmed

# One field: a comma, then any mix of quoted parts, in which commas and doubled
# quotes are text, and other characters than commas.  A quote that is never
# closed is such a character.  Lines are read with a comma put in front, so every
# field, empty ones included, starts with the comma it consumes.  Possessive
# quantifiers keep long fields from backtracking.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'
TRAILING_CR = r"\r\z"
BOM = "\ufeff"
PERSON_COLUMNS = ("name", "age", "salary")
EXPECTED_HEADER = ",".join(PERSON_COLUMNS)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, TRAILING_CR, "")


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: quotes removed, doubled quotes undone, empty as null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_fields(line: Column) -> Column:
    """array<string> of the line's field values."""
    return F.transform(raw_fields(line), unquote)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Lines with repeated captures of the same (file_id, line_no) removed."""
    return lines.dropDuplicates(["file_id", "line_no"])


def is_data_line(line_no: Column, text: Column) -> Column:
    """A line that yields a row: not the header and not empty."""
    return (line_no != 1) & (text != "")


def data_lines(lines: DataFrame, unique: bool = True) -> DataFrame:
    """(file_id, line_no, text) of the lines that yield rows.

    Headers and empty lines are dropped before repeated captures are
    removed, so they never reach the shuffle; ``line_no <> 1`` reaches the
    Parquet scan.  With ``unique=False`` repeated captures stay, for callers
    that remove them later.
    """
    text = strip_cr(F.col("line"))
    kept = lines.where(is_data_line(F.col("line_no"), text))
    return (unique_lines(kept) if unique else kept).select("file_id", "line_no", text.alias("text"))


def scan_lines(lines: DataFrame, columns: Sequence[str] = PERSON_COLUMNS, unique: bool = True) -> DataFrame:
    """Rows of (file_id, line_no, <columns>) by field position."""
    parsed = data_lines(lines, unique).select("file_id", "line_no", split_fields(F.col("text")).alias("f"))
    return parsed.select(
        "file_id", "line_no", *[field(F.col("f"), i + 1).alias(c) for i, c in enumerate(columns)]
    )


def header_text(line: Column) -> Column:
    """A header line without trailing carriage return and leading byte-order mark."""
    return F.regexp_replace(strip_cr(line), "^" + BOM, "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file_id in ``lines``: its cleaned header (null if uncaptured).

    Only line 1 is read for its text (the filter reaches the Parquet scan);
    the other lines contribute just their file_id.
    """
    first = lines.where(F.col("line_no") == 1).dropDuplicates(["file_id", "line_no"])
    texts = first.select("file_id", header_text(F.col("line")).alias("header"))
    return lines.select("file_id").distinct().join(texts, "file_id", "left")


def header_check(lines: DataFrame) -> DataFrame:
    """(file_id, header, passes): the header is exactly name,age,salary, any case."""
    return headers(lines).select(
        "file_id", "header", F.coalesce(F.lower(F.col("header")) == EXPECTED_HEADER, F.lit(False)).alias("passes")
    )


def scan_checked_lines(lines: DataFrame) -> DataFrame:
    """Rows of files whose header passes the check; failing files give none.

    The accepted file ids are semi-joined to the lines before any line is
    parsed, so refused files are never split into fields.
    """
    accepted = header_check(lines).where("passes").select("file_id")
    return scan_lines(lines.join(accepted, "file_id", "left_semi"))


def refused_files(lines: DataFrame) -> DataFrame:
    """(file_id, header) of the files whose header fails the check."""
    return header_check(lines).where(~F.col("passes")).select("file_id", "header")


def irregular_lines(lines: DataFrame, expected_fields: int = len(PERSON_COLUMNS)) -> DataFrame:
    """Data lines whose number of fields is not ``expected_fields``."""
    counted = data_lines(lines).select(
        "file_id", "line_no", F.size(raw_fields(F.col("text"))).cast("bigint").alias("n_fields"),
        F.col("text").alias("line"),
    )
    return counted.where(F.col("n_fields") != expected_fields)


def file_row_counts(lines: DataFrame) -> DataFrame:
    """(file_id, n_rows): rows each file yields, 0 for a header-only file.

    Each line is reduced to a flag before the shuffle that drops repeated
    captures, so no line text is shuffled.
    """
    flags = lines.select(
        "file_id", "line_no", is_data_line(F.col("line_no"), strip_cr(F.col("line"))).cast("int").alias("data")
    )
    per_line = flags.groupBy("file_id", "line_no").agg(F.max("data").alias("data"))
    return per_line.groupBy("file_id").agg(F.sum("data").cast("bigint").alias("n_rows"))


def header_positions(lines: DataFrame, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Per file, the 1-based position of each wanted column in its own header.

    Header fields are split like data fields, trimmed and compared ignoring
    case; the first of repeated names counts; a missing name gives null.
    """
    first = lines.where(F.col("line_no") == 1).dropDuplicates(["file_id", "line_no"])
    named = first.select("file_id", split_fields(header_text(F.col("line"))).alias("h"))
    norm = F.transform(F.col("h"), lambda x: F.lower(trimmed(F.coalesce(x, F.lit("")))))
    return named.select(
        "file_id",
        *[
            F.when(F.array_position(norm, F.lit(c)) > 0, F.array_position(norm, F.lit(c))).alias(f"{c}_pos")
            for c in columns
        ],
    )


def scan_lines_by_header(lines: DataFrame, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Rows with fields mapped by each file's own header names.

    The per-file positions (one small row per file) are joined to the lines;
    Spark broadcasts them when the planner finds them small.
    """
    positions = header_positions(lines, columns)
    parsed = data_lines(lines).select("file_id", "line_no", split_fields(F.col("text")).alias("f"))
    joined = parsed.join(positions, "file_id", "left")
    return joined.select(
        "file_id", "line_no",
        *[F.try_element_at(F.col("f"), F.col(f"{c}_pos").cast("int")).alias(c) for c in columns],
    )
