"""Dropping lines that repeat across documents.

Lines are compared by a hash of their normalised form, so only hashes, keys and
positions are shuffled for the counts; each text is split once more at the end
and its surviving lines are joined in their old order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.groups import PARTS
from shardprofile.sources.storage import fresh_path, write_table

WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def split_lines(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and ``n_lines`` and ``n_dropped``.

    A line repeats when its normalised form has at least ``min_chars``
    characters and occurs in at least ``min_docs`` documents.  It stays in the
    document of smallest ``key`` that holds it, wherever it stands there, and goes
    from all others.  Rows of equal key count as one document and each row is
    filtered on its own; a row without key keeps its lines.  Columns already
    called ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    version = F.xxhash64(text)
    split = docs.select(F.col(key).alias("key"), version.alias("version"), F.posexplode(split_lines(F.col(text))))
    line = normalised(F.col("col"))
    # Two hashes with different seeds: 128 bits tell lines apart at any corpus size.
    hashed = split.where(F.char_length(line) >= min_chars).select(
        "key", "version", "pos", F.struct(F.xxhash64(line), F.xxhash64(F.lit(1), line)).alias("line"),
        F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("tinyint").alias("part"),
    )
    lines = write_table(spark, hashed, fresh_path(spark, "lines"))
    # A line's documents are dealt over parts, so that no task holds all of a very common line.
    parts = (
        lines.select("line", "part", "key").distinct()
        .groupBy("line", "part").agg(F.count("key").alias("n"), F.min("key").alias("home"))
    )
    repeated = (
        parts.groupBy("line").agg(F.sum("n").alias("n"), F.min("home").alias("home"), F.collect_list("part").alias("parts"))
        .where(F.col("n") >= min_docs).select("line", "home", F.explode("parts").alias("part"))
    )
    dropped = (
        lines.join(repeated, ["line", "part"]).where(F.col("key") != F.col("home"))
        .groupBy("key", "version").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )
    all_lines = split_lines(F.col(text))
    marked = docs.join(
        dropped.select(*(F.col(c).alias(f"_{c}") for c in dropped.columns)),
        (F.col(key) == F.col("_key")) & (version == F.col("_version")), "left",
    )
    # The kept stretches between dropped positions, so the work is linear in the lines.
    ends = F.array_append(F.col("_dropped"), F.size(all_lines))
    stretches = F.transform(
        ends,
        lambda end, i: F.slice(
            F.col("_lines"), F.when(i == 0, 1).otherwise(F.get(F.col("_dropped"), i - 1) + 2),
            end - F.when(i == 0, 0).otherwise(F.get(F.col("_dropped"), i - 1) + 1),
        ),
    )
    kept = F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(F.flatten(stretches), "\n"))
    columns = [kept.alias(c) if c.lower() == text.lower() else F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return marked.withColumn("_lines", all_lines).select(
        *columns,
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
