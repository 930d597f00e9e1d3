"""Exact quantiles and frequent values of columns too large for one task.

Both start from counted values: one row per group and distinct value with the
number of rows that hold it.  Quantiles are found by rank.  The values are dealt
into sorted ranges, the ranges' row counts tell which one holds a rank, and only
that range is counted through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardprofile.sources.storage import fresh_path, write_table


def exact_quantiles(counted: DataFrame, groups: Sequence[str], percents: dict[str, int]) -> DataFrame:
    """One row per group with a column per entry of ``percents``: its exact quantile.

    ``counted`` has ``groups``, ``value`` and ``n``.  A quantile is the smallest
    value such that at least that percentage of the group's rows hold no larger
    one; nothing is interpolated.  The sorted ranges are written to the session's
    checkpoint folder, so that every later step sees the same ones.
    """
    spark, keys = counted.sparkSession, list(groups)
    ranged = counted.select(*keys, "value", "n").repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id())
    ranged = write_table(spark, ranged, fresh_path(spark, "value-ranges"))
    sizes = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("size"))
    in_order = Window.partitionBy(*keys).orderBy("range")
    placed = sizes.select(
        "*", (F.sum("size").over(in_order) - F.col("size")).alias("ahead"), F.sum("size").over(Window.partitionBy(*keys)).alias("total")
    )
    ranks = F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), F.expr(f"(total * {percent} + 99) div 100").alias("rank")) for name, percent in percents.items()
    )))
    wanted = (
        placed.withColumn("wanted", ranks).select("*", "wanted.*")
        .where("rank > ahead and rank <= ahead + size").select(*keys, "range", "name", (F.col("rank") - F.col("ahead")).alias("rank"))
    )
    running = Window.partitionBy(*keys, "range", "name").orderBy("value")
    reached = (
        ranged.join(wanted, [*keys, "range"]).withColumn("reached", F.sum("n").over(running)).where("reached >= rank")
    )
    return reached.groupBy(*keys).agg(*(F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents))


def most_frequent(counted: DataFrame, groups: Sequence[str], most: int, out: str) -> DataFrame:
    """One row per group with the array ``out`` of its ``most`` most frequent values, ties by value.

    Every task keeps only its own ``most`` values per group before any is moved.
    """
    by_count = Window.partitionBy(*groups).orderBy(F.desc("n"), "value")
    first = counted.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= most)
    gathered = F.array_sort(F.collect_list(F.struct("place", "value")))
    return first.groupBy(*groups).agg(F.transform(gathered, lambda e: e["value"]).alias(out))
