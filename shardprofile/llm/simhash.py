"""Near-duplicate texts by SimHash fingerprints.

A text's 64-bit fingerprint holds, bit by bit, the majority over the hashes of
its word shingles, so texts that share most shingles differ in few bits.  Texts
whose fingerprints differ in at most ``MAX_BITS`` bits are linked.

Candidates come from the pigeonring principle.  Put the eight bytes of two
fingerprints on a ring and count the differing bits of each byte.  If at most
three bits differ in all, then from some byte on every chain of l consecutive
bytes holds at most 3 * l / 8 of them, rounded down: none in the first two bytes
and at most one in the first five.  So two fingerprints within reach agree on
two consecutive bytes and on two of the three that follow, and are joined on
these 32 bits; the budgets of all longer chains then prune pairs before the full
count of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import text_blocks, with_columns
from shardprofile.llm.components import components
from shardprofile.llm.groups import with_smallest
from shardprofile.sources.storage import fresh_path, write_table

MAX_BITS = 3
SEGMENTS = 8
SEED = 42

# Each byte value as eight lanes of one byte, one lane per bit.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """Majority of the bits of XXH64 over the text's word shingles; 0 without words.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) > words_per_shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], np.uint64)
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    # A lane counts to 255, so sum that many hashes at a time.
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with a ``simhash`` bigint in place of the text; null reads as empty."""
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "simhash")]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("simhash")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, words_per_shingle) for block in text_blocks(batch, "_text") for t in block]
            yield with_columns(batch, drop=("_text",), simhash=pa.array(values, pa.int64()))

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(run, schema)


def _turned(bits: str) -> str:
    """SQL for ``bits`` turned so that byte ``start`` of the ring is the lowest."""
    return f"(shiftrightunsigned({bits}, 8 * start) | shiftleft({bits}, 64 - 8 * start))"


def _within_chain_budgets(difference: str) -> Column:
    """True where every chain from the ring's first byte on keeps its part of the allowed bits."""
    chains = ((length, MAX_BITS * length // SEGMENTS) for length in range(3, SEGMENTS))
    return F.expr(" AND ".join(f"bit_count({difference} & {(1 << 8 * l) - 1}L) <= {most}" for l, most in chains))


def close_pairs(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct ``simhash`` values that differ in one to ``MAX_BITS`` bits.

    Every value has 24 keys, far more than Spark expects from the size of its
    table, so the join is told to shuffle them and not to gather them in the driver.
    """
    keys = (
        distinct.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
        .withColumn("ring", F.expr(_turned("simhash")))
        # The byte of the three after the first two that may differ.
        .select("simhash", "start", "ring", F.explode(F.array(F.lit(2), F.lit(3), F.lit(4))).alias("free"))
        .withColumn("bits", F.expr("ring & 1099511627775L & ~shiftleft(255L, 8 * free)"))
        .select("simhash", "ring", F.struct("start", "free", "bits").alias("key"))
    )
    left, right = (keys.withColumnsRenamed({"simhash": s, "ring": f"ring_{s}"}) for s in ("a", "b"))
    return (
        left.join(right.hint("merge"), "key")
        .where(F.col("a") < F.col("b"))
        .where(_within_chain_budgets("(ring_a ^ ring_b)"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
        .distinct()
    )


def _grouped(docs: DataFrame, key: str, text: str, words_per_shingle: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row of ``docs``, and each fingerprint with its group's smallest key."""
    spark = docs.sparkSession
    prints = write_table(
        spark, fingerprints(docs.select(key, text), text, words_per_shingle), fresh_path(spark, "simhash")
    )
    classes = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    joined = components(close_pairs(classes.select("simhash")))
    roots = classes.join(joined.withColumnRenamed("node", "simhash").hint("merge"), "simhash", "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("component")
    )
    named = with_smallest(roots, "component", F.col("simhash"), F.col("first"), "component_id")
    return prints, named.select("simhash", "component_id")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``simhash`` and ``component_id``.

    The component is the smallest key reachable over fingerprints that are equal
    or differ in at most three bits.  Texts without words share fingerprint 0 and
    so form one group.  Rows of equal key are kept, each in the group of its text.
    """
    prints, named = _grouped(docs, key, text, words_per_shingle)
    return prints.join(named.hint("merge"), "simhash").select(key, "simhash", "component_id")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group of ``docs``, columns unchanged.

    It is the one of smallest ``key``; documents without key come last.  Of rows
    equal in key and text one stays.
    """
    content = {"_h1": F.xxhash64(key, text), "_h2": F.xxhash64(F.lit(1), key, text)}
    rank = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), *(h.alias(name) for name, h in content.items()))
    _, named = _grouped(docs.select(rank.alias("rank"), F.col(text).alias("text")), "rank", "text", 3)
    firsts = named.select("component_id._h1", "component_id._h2").distinct()
    kept = docs.withColumns(content).join(firsts.hint("merge"), list(content), "left_semi").dropDuplicates(list(content))
    return kept.select(*(f"`{c}`" for c in docs.columns))
