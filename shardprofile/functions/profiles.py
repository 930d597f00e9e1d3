"""Column profiles as reusable aggregate column functions.

Each function returns one aggregate ``Column`` built only from Spark's own
aggregates, so it can be mixed with any other aggregate in a ``df.agg`` or
``groupBy().agg`` and is planned with partial aggregation:

    df.agg(string_profile("name", order_by=["line_no"]).alias("name"),
           numeric_profile("age").alias("age"))

``string_profile`` gives struct<concatenated, unique_count, total_count> and
``numeric_profile`` struct<sum, avg, min, max, count>; ``string_summary`` and
``numeric_summary`` give the rendered one-line summaries.  Text is read as
numbers by the rules of ``functions.numbers``.  For whole tables,
``operators.profile.profile`` does the same work and reads each text only
once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardprofile.functions import render
from shardprofile.operators.aggregates import (
    STATE_SUFFIXES,
    finish_numeric_from,
    numeric_state_from_values,
    value_inputs,
)
from shardprofile.operators.profile import ordered_join


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric_parts(c: Column, text: bool) -> dict[str, Column]:
    """The numeric state aggregates of one column, by part name."""
    states = numeric_state_from_values("x", *value_inputs(c, text))
    return dict(zip(STATE_SUFFIXES, states))


def numeric_profile(c: Column | str, text: bool = True, specials: str = "propagate") -> Column:
    """Aggregate: struct<sum, avg, min, max, count> of a numeric or text column."""
    parts = _numeric_parts(_col(c), text)
    return F.struct(*finish_numeric_from(parts.__getitem__, None, specials))


def string_profile(
    c: Column | str, order_by: Sequence[Column | str] | None = None, concat: bool = True
) -> Column:
    """Aggregate: struct<concatenated, unique_count, total_count> of a text column.

    Values join with ", " in ``order_by`` order (by value, nulls last, when
    no order is given), null printed as ``null``; ``concat=False`` leaves the
    text empty for tables too large for one cell.  unique_count counts null
    as one value of its own.
    """
    v = _col(c)
    keys = [_col(k) for k in (order_by or [])]
    text = ordered_join(v, keys, nulls_last_by_value=not keys) if concat else F.lit("")
    unique = (F.count_distinct(v) + F.coalesce(F.max(v.isNull().cast("int")), F.lit(0))).cast("bigint")
    return F.struct(text.alias("concatenated"), unique.alias("unique_count"), F.count(F.lit(1)).alias("total_count"))


def string_summary(c: Column | str, order_by: Sequence[Column | str] | None = None, concat: bool = True) -> Column:
    """Aggregate: 'Concatenated: C | Unique Count: U | Total Count: T'."""
    p = string_profile(c, order_by, concat)
    return render.string_summary(p["concatenated"], p["unique_count"], p["total_count"])


def numeric_summary(c: Column | str, text: bool = True) -> Column:
    """Aggregate: 'Sum: S | Avg: A | Min: M | Max: X | Count: N'."""
    p = numeric_profile(c, text)
    return render.numeric_summary(p["sum"], p["avg"], p["min"], p["max"], p["count"])
