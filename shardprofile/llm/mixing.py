"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order.  A document's virtual finish
time is the number of words its source has served up to and including it,
divided by the source's target, so every source reaches its target at time 1.
Taking documents in order of finish time until the budget is spent serves all
sources in proportion at every moment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardprofile.sources.storage import fresh_path, write_table

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_STRETCH = 5000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Rows (source, source_size, rows, target) for documents of (source, size).

    Sources in order of their names, null last, get ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_repeats`` times the size of
    its source; the others share what is left by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    everything = Window.partitionBy()
    weighed = totals.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), turn % len(weights)),
        "most": max_repeats * F.col("source_size"),
        "budget": F.sum("source_size").over(everything),
    }).withColumn("full_at", F.col("most") / F.col("weight"))
    # If the sources that fill up first are full, the rest share what is left at one rate.
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0))
    rated = weighed.withColumn("rate", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything)
    return rated.withColumn("level", level).select(
        "source", "source_size", "rows", "budget",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"),
    )


def _queue(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with its targets and ``served``, the source's words up to and including the row.

    Running sums take two steps, so that a large source is spread over many
    tasks: first over equal stretches of the shuffled order, then inside each.
    """
    fraction = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    queued = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("stretch", F.floor(fraction * F.ceil(F.col("rows") / ROWS_PER_STRETCH)))
    )
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        queued.groupBy("source", "stretch").agg(F.sum("words").alias("words"))
        .select(
            F.col("source").alias("_source"), F.col("stretch").alias("_stretch"),
            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"),
        )
    )
    inside = Window.partitionBy("source", "stretch").orderBy("draw")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch"))
    return queued.join(starts, same).withColumn("served", F.col("start") + F.sum("words").over(inside))


def _finish(turn: Column | int) -> Column:
    """Virtual finish time when the source is served for the ``turn``-th time, from 0."""
    return (turn * F.col("source_size") + F.col("served")) / F.col("target")


def _last_finish(queue: DataFrame, max_repeats: int) -> float:
    """The latest finish time up to which all documents together fit the budget."""
    taken = queue.where("words > 0").select(
        "words", "budget", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"),
        "source_size", "served", "target",
    ).select("words", "budget", _finish(F.col("turn")).alias("finish"))
    slices = max(1, queue.count() // ROWS_PER_STRETCH)
    taken = taken.withColumn("slice", F.floor(F.col("finish") * slices))
    running = F.sum("words").over(Window.orderBy("slice"))
    over = (
        taken.groupBy("slice").agg(F.sum("words").alias("words"), F.max("budget").alias("budget"))
        .select("slice", "words", "budget", running.alias("running"))
        .where("running > budget").orderBy("slice").first()
    )
    if over is None:
        return math.inf
    left = over["budget"] - (over["running"] - over["words"])
    fitting = (
        taken.where(F.col("slice") == over["slice"])
        .select("finish", F.sum("words").over(Window.orderBy("finish")).alias("running"))
        .where(F.col("running") <= left).agg(F.max("finish")).first()[0]
    )
    return fitting if fitting is not None else math.nextafter(over["slice"] / slices, -math.inf)


def mix(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
    key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to ``max_repeats``
    times.  The budget is the number of words of all documents.  A null source is
    a source of its own.  A text without words has size 0 and is taken with the
    document before it; a source of such texts only is not taken.  Rows equal in
    key and text are taken together.  The order is a hash, so reruns agree.
    Columns already called by one of the four names are replaced.
    """
    spark = docs.sparkSession
    draw = F.xxhash64(F.lit("mix"), key, text)
    sizes = docs.select(F.col(source).alias("source"), draw.alias("draw"), word_count(F.col(text)).alias("size"))
    sizes = sizes.groupBy("source", "draw").agg(F.max("size").alias("size"), F.sum("size").alias("words"))
    sizes = write_table(spark, sizes, fresh_path(spark, "mixing"))
    targets = source_targets(sizes.select("source", F.col("words").alias("size")), weights, max_repeats)
    queue = write_table(spark, _queue(sizes, targets), fresh_path(spark, "mixing"))
    last = _last_finish(queue, max_repeats)
    turns = (F.when(_finish(turn) <= last, 1).otherwise(0) for turn in range(max_repeats))
    copies = F.when(F.col("target") > 0, sum(turns, F.lit(0))).otherwise(0)
    taken = queue.select(
        F.col("source").alias("_source"), F.col("draw").alias("_draw"),
        "size", "source_size", "target", copies.alias("copies"),
    )
    # The hash is a column of its own, so that a text nobody reads afterwards is not shuffled.
    kept = docs.drop("size", "source_size", "target", "copies").withColumns({"_own_source": F.col(source), "_own_draw": draw})
    same = F.col("_own_source").eqNullSafe(F.col("_source")) & (F.col("_own_draw") == F.col("_draw"))
    return kept.join(taken, same).drop("_source", "_draw", "_own_source", "_own_draw")
