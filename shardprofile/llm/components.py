"""Connected components of a large, distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.groups import with_smallest
from shardprofile.sources.storage import fresh_path, write_table


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and loops do not
    matter.  Each turn every node moves to the first of itself and its
    neighbours in an order by hash, and nodes that meet become one.  The order
    is as good as random, so a constant part of the nodes goes each turn even
    along a chain.  The turns' steps are then joined back to front.  Steps and
    remaining links are written to the session's checkpoint folder each turn,
    which keeps plans short and survives lost executors.  Both grow with the links,
    so their joins shuffle them and never gather them in the driver.
    """
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return write_table(spark, df, fresh_path(spark, "components"))

    steps = []
    ranked = [F.struct(F.xxhash64(end).alias("rank"), F.col(end).alias("id")).alias(end) for end in ("a", "b")]
    links = written(links.where("a <> b").select(*ranked))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = written(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
            .select("node", F.least("node", "b").alias("component"))
        )
        steps.append(step)
        links = written(
            links.join(step.withColumnsRenamed({"node": "a", "component": "a2"}).hint("merge"), "a")
            .join(step.withColumnsRenamed({"node": "b", "component": "b2"}).hint("merge"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
    if not steps:
        return links.select(F.col("a.id").alias("node"), F.col("a.id").alias("component"))
    result = steps.pop()
    while steps:
        later = result.select(F.col("node").alias("component"), F.col("component").alias("last"))
        result = (
            steps.pop().join(later.hint("merge"), "component", "left")
            .select("node", F.coalesce("last", "component").alias("component"))
        )
    result = written(result.select("node.id", "component"))
    named = with_smallest(result, "component", F.col("id"), F.col("id"), "smallest")
    return named.select(F.col("id").alias("node"), F.col("smallest").alias("component"))
