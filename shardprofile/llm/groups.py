"""Giving every row of a group the group's smallest value, however large the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64  # parts that a large group is dealt over


def with_smallest(rows: DataFrame, group: str, spread: Column, value: Column, name: str) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``group`` as column ``name``.

    Rows are dealt over parts of their group by a hash of ``spread``.  The parts'
    smallest values are combined and handed back to the parts that exist, so no
    task holds more than a part of a group.  Rows without group are left out.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
    parts = dealt.groupBy(group, "_part").agg(F.min(value).alias(name))
    whole = parts.groupBy(group).agg(F.min(name).alias(name), F.collect_list("_part").alias("_parts"))
    smallest = whole.select(group, name, F.explode("_parts").alias("_part"))
    return dealt.join(smallest.hint("merge"), [group, "_part"]).drop("_part")  # as many groups as rows, at worst
