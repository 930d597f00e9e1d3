"""Near-duplicate embeddings by cosine, from int8 tile products with error bounds.

All vectors are compared in tiles of two blocks.  A tile first multiplies the
vectors quantised to int8, which is exact and fast.  The length of what a vector
loses by quantisation bounds the error of every product, so most pairs are
settled as linked or not; only pairs that the bound leaves open are computed in
double precision.  A tile returns counts and a spanning forest of its links, never
the links themselves, so dense groups stay small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.components import components
from shardprofile.sources.storage import fresh_path, write_table

STRIPE = 512  # rows of a tile multiplied at a time
TILE = "id bigint, linked_to bigint, links bigint"


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values and a scale each, and the length of what is lost."""
    scales = np.abs(vectors).max(axis=1) / 127
    values = np.rint(vectors / scales[:, None]).astype(np.int8)
    return values, scales, np.linalg.norm(vectors - values * scales[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool):
    """Yield, for each row of ``left`` with links, the row and its linked rows of ``right``.

    Rows are unit vectors in double precision.  With ``same`` both sides are the
    same block and each pair is given once.
    """
    (a, scale_a, lost_a), (b, scale_b, lost_b) = quantise(left), quantise(right)
    # Products of int8 vectors are whole numbers that this type holds exactly.
    exact = np.float32 if 127 * 127 * left.shape[1] < 1 << 24 else np.float64
    columns = b.astype(exact).T
    worst, slack = lost_b.max(), 1e-6  # slack: rounding when products are scaled
    for top in range(0, len(left), STRIPE):
        rows = slice(top, top + STRIPE)
        products = a[rows].astype(exact) @ columns
        products *= scale_b.astype(exact)
        least = (threshold - slack - lost_a[rows] - worst * (1 + lost_a[rows])) / scale_a[rows]
        i, j = np.nonzero(products >= least[:, None].astype(exact))
        if same:
            i, j = i[i + top < j], j[i + top < j]
        about = products[i, j] * scale_a[top + i]
        error = lost_a[top + i] + lost_b[j] * (1 + lost_a[top + i]) + slack
        linked = about - error >= threshold
        open_pairs = np.flatnonzero(~linked & (about + error >= threshold))
        for part in np.array_split(open_pairs, max(1, len(open_pairs) // 50_000)):
            cosines = np.einsum("ij,ij->i", left[top + i[part]], right[j[part]])
            linked[part] = cosines >= threshold
        i, j = i[linked] + top, j[linked]
        ends = np.flatnonzero(np.diff(i, append=-1)) + 1
        for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
            yield int(i[start]), j[start:end]


def _compare(threshold: float):
    def tile(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        first = int(block.min())
        left = np.flatnonzero(block == first)
        right = np.flatnonzero(block != first)
        same = table.column("low")[0] == table.column("high")[0]
        if same:
            right = left
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        forest = []
        if len(left) and len(right):
            for i, js in linked_pairs(vectors[left], vectors[right], threshold, same):
                i, js = left[i], right[js]
                links[i] += copies[js].sum()
                links[js] += copies[i]
                parts = np.unique(np.append(roots[js], roots[i]))
                if len(parts) > 1:
                    forest.extend((part, parts[0]) for part in parts[1:])
                    roots[np.isin(roots, parts)] = parts[0]
        linked = np.flatnonzero(links)
        joined = np.array(forest, np.int64).reshape(-1, 2)
        return pa.table({
            "id": np.concatenate([ids[linked], ids[joined[:, 0]]]),
            "linked_to": pa.array([None] * len(linked) + ids[joined[:, 1]].tolist(), pa.int64()),
            "links": np.concatenate([links[linked], np.zeros(len(joined), np.int64)]),
        })

    return tile


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding", block_rows: int = 8192
) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of equal length are linked when their cosine is at least
    ``threshold``.  ``component_id`` is the smallest key reachable by links and
    ``kept`` marks the row that has it.  A vector that is null, empty or zero or
    holds a null or non-finite component links with nothing, copies included.
    Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    value = F.col(vector)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    # Adding 0 turns negative zeros into zeros.
    plain = F.transform(value, lambda x: x + F.lit(0).cast("float"))
    content = F.when(usable, F.struct(F.xxhash64(plain), F.xxhash64(F.lit(1), plain), F.size(value)))
    rows = vectors.select(F.col(key).alias("id"), content.alias("content"), F.when(usable, value).alias("vector"))
    classes = write_table(
        spark,
        rows.where("content is not null").groupBy("content")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        fresh_path(spark, "vectors"),
    )
    blocks = max(1, math.ceil(classes.count() / block_rows))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = (
        classes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn("other", other)
        .select("id", "copies", "vector", "block", F.size("vector").alias("length"),
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = write_table(
        spark, tiles.groupBy("length", "low", "high").applyInArrow(_compare(threshold), TILE), fresh_path(spark, "vectors")
    )
    counts = found.where("linked_to is null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("linked_to is not null").select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    named = (
        classes.select("content", "id", "copies")
        .join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id", "content").join(named, "content", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
