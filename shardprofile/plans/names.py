"""One standard spelling for person names that are written in several ways."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shardprofile.sources.storage import fresh_path, write_table
from shardprofile.sources.tables import person_records

# All characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def name_key(name: str) -> str:
    """What all spellings of a name share: letters without case, in one Unicode form, single spaces."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


@F.pandas_udf(StringType())
def name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def spellings(names: DataFrame) -> DataFrame:
    """(name, n_rows, standard_name) of every name in column ``name`` that has another spelling.

    The standard is the spelling of most rows, ties going to the first by code
    point.  Null and blank names have no spellings.  Names are counted before they
    reach Python, so each distinct one is folded once.
    """
    counted = names.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted.withColumn("key", name_keys("name")).where("key <> ''")
    standard = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("n_rows"), "name"))["name"].alias("standard_name")
    ).where("n > 1")
    return keyed.join(standard, "key").select("name", "n_rows", "standard_name")


def standard_people_names(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The spellings of person names that have several, each with its standard.

    Writes two tables under ``out``, a fresh folder by default: ``spellings``, which
    is also returned, and ``people``, every person record once with its standard name.
    """
    out = out or fresh_path(spark, "standard-names")
    people = person_records(spark, folder).dropDuplicates(["record_id"])
    found = write_table(spark, spellings(people.select("name")), f"{out}/spellings")
    renamed = people.join(found.select("name", "standard_name"), "name", "left").withColumn("name", F.coalesce("standard_name", "name"))
    write_table(spark, renamed.select(*people.columns), f"{out}/people")
    return found
