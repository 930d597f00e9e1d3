"""Distinct counting: exact and sketched.

Exact distinct counts treat null as one value of its own.  The estimate uses
Spark's HLL sketch (``hll_sketch_agg``), which keeps bounded memory per
group, counts small sets exactly (it keeps the hashed values themselves
until the set grows), and merges across groups with ``hll_union_agg``.  The
estimate is read from a union of the sketch with itself, which makes it a
function of the sketch's registers only, so it does not depend on the order
in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sketch size: 2^16 registers give a relative standard error of about 0.4%.
SKETCH_LG_K = 16


def null_flag(c: Column) -> Column:
    """Aggregate: 1 when the group holds a null, else 0."""
    return F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def exact_unique(c: Column) -> Column:
    """Aggregate: number of distinct values, null counting as one."""
    return (F.count_distinct(c) + null_flag(c)).cast("bigint")


def sketch(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: HLL sketch of the non-null values.

    The sketch skips empty strings, so every value enters it behind a fixed
    one-character prefix: the mapping is one to one, and the empty text
    counts like any other value.
    """
    return F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k)


def merge_sketches(s: Column) -> Column:
    """Aggregate: union of sketches."""
    return F.hll_union_agg(s)


def sketch_estimate(s: Column) -> Column:
    """Order-independent estimate of a sketch; 0 for no sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union(s, s)), F.lit(0)).cast("bigint")


def approx_unique(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: estimated number of distinct values, null counting as one."""
    return (sketch_estimate(sketch(c, lg_k)) + null_flag(c)).cast("bigint")
