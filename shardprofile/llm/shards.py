"""Dealing documents into shards of bounded size by extendible hashing.

A shard is a bucket of all documents whose hash starts with certain bits.  Only
a bucket over the byte limit splits on its next bit, so shards have different
numbers of bits and a new document finds its shard from its own hash.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardprofile.sources.storage import fresh_path, write_table

CROWD_ROWS = 1_000_000  # equal rows numbered by one task


def deal_into_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, its leading hash bits after an ``s``, and ``shard_bytes``.

    The size of a document is its text in UTF-8; null counts as empty.  Every
    shard fits ``max_bytes`` unless it holds a single document.  Rows equal in key
    and text share all bits of their hash; where they are too large together,
    their own numbers go on as bits.  Columns already called ``shard`` or
    ``shard_bytes`` are replaced.
    """
    spark = docs.sparkSession
    place = F.xxhash64(key, text)
    sizes = docs.select(place.alias("place"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    unplaced = write_table(spark, sizes.groupBy("place").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), fresh_path(spark, "shards"))
    total = unplaced.agg(F.sum("bytes")).first()[0] or 0
    # Count a few bits beyond those that equal buckets would need; what is still too large goes deeper.
    low, high = 0, min(64, max(1, math.ceil(math.log2(max(1, total / max_bytes))) + 4))
    placed = []
    while not placed or not unplaced.isEmpty():
        cells = unplaced.groupBy(F.shiftrightunsigned("place", 64 - high).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("places")
        )
        prefix = F.when(F.col("bits") == 0, 0).otherwise(F.expr(f"shiftrightunsigned(cell, {high} - bits)"))
        levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn("prefix", prefix)
        fitting = (
            levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("places").alias("places"))
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("places") == 1))
            .drop("places")
        )
        shards = levels.join(fitting, ["bits", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("bits", "prefix", "shard_bytes")).alias("shard")
        )
        found = write_table(
            spark,
            unplaced.join(shards, F.shiftrightunsigned("place", 64 - high) == F.col("cell"), "left").drop("cell"),
            fresh_path(spark, "shards"),
        )
        placed.append(found.where(F.col("shard").isNotNull()))
        unplaced = found.where(F.col("shard").isNull()).select("place", "bytes", "rows")
        low, high = high, min(64, high + 8)
    directory = placed[0]
    for more in placed[1:]:
        directory = directory.unionByName(more)
    bits = F.when(F.col("shard.bits") == 0, "").otherwise(F.lpad(F.bin("shard.prefix"), F.col("shard.bits"), F.lit("0")))
    directory = directory.select(
        F.col("place").alias("_place"), F.concat(F.lit("s"), bits).alias("shard"), "shard.shard_bytes",
        F.col("bytes").alias("_bytes"), F.col("rows").alias("_rows"),
    )
    # The hash is a column of its own, so that a text nobody reads afterwards is not shuffled.
    kept = docs.drop("shard", "shard_bytes").withColumn("_own_place", place)
    too_large = (F.col("shard_bytes") > max_bytes) & (F.col("_rows") > 1)

    def placed_rows(places: DataFrame) -> DataFrame:
        return kept.join(places, F.col("_own_place") == F.col("_place")).drop("_own_place")

    together = placed_rows(directory.where(~too_large).drop("_bytes", "_rows")).drop("_place")
    crowds = directory.where(too_large)
    return together if crowds.isEmpty() else together.unionByName(_part_equal_rows(placed_rows(crowds), max_bytes))


def _part_equal_rows(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shards for rows that share a place and are too large together, as many per shard as fit.

    A crowd of over ``CROWD_ROWS`` rows is numbered by several tasks.
    """
    own_bytes = (F.col("_bytes") / F.col("_rows")).cast("bigint")
    lane = F.pmod(F.monotonically_increasing_id(), F.ceil(F.col("_rows") / CROWD_ROWS))
    numbered = rows.withColumn("_lane", lane).withColumn(
        "_number", F.row_number().over(Window.partitionBy("_place", "_lane").orderBy("_place")) - 1
    )
    shelf = F.floor(F.col("_number") / F.greatest(F.lit(1), F.floor(max_bytes / own_bytes)))
    shelved = numbered.withColumn("_shelf", F.concat(*(F.lpad(F.bin(c), 32, "0") for c in (F.col("_lane"), shelf))))
    held = F.count("*").over(Window.partitionBy("_place", "_shelf"))
    return shelved.withColumns({"shard": F.concat("shard", "_shelf"), "shard_bytes": held * own_bytes}).drop(
        "_place", "_lane", "_number", "_shelf", "_bytes", "_rows"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard under ``path``, which must be new."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
