"""Table profiles: several column profiles in one scan.

``profile`` returns typed figures; ``profile_summaries`` renders them as the
summary strings, with the string column's values concatenated in a given
order.  Both run as a single Spark aggregation, global or grouped, so Spark
plans partial aggregation on every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardprofile.functions import render
from shardprofile.functions.numbers import field_type, require_numbers, with_number_parts
from shardprofile.operators.aggregates import (
    finish_numeric,
    numeric_state,
    string_counts,
    string_figure_names,
)

SEPARATOR = ", "
NULL_TEXT = "null"


def _names(cols: Sequence[str] | str | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def profile(
    df: DataFrame,
    strings: Sequence[str] = (),
    numerics: Sequence[str] = (),
    group_by: Sequence[str] | str | None = None,
    specials: str = "propagate",
    on_bad: str = "skip",
) -> DataFrame:
    """Typed profile of ``strings`` and ``numerics`` in one aggregation.

    String columns give ``<c>_unique_count`` and ``<c>_total_count``; numeric
    columns (text is parsed as numbers) give ``<c>_sum``, ``_avg``, ``_min``,
    ``_max`` and ``_count``.  Without ``group_by`` the result is one row, also
    for an empty input.  Text that is no number is skipped, or, with
    ``on_bad="error"``, fails the job naming the column.
    """
    keys = _names(group_by)
    if on_bad == "error":
        df = require_numbers(df, [n for n in numerics if isinstance(field_type(df, n), T.StringType)])
    elif on_bad != "skip":
        raise ValueError(f"unknown on_bad mode {on_bad!r}")
    df = with_number_parts(df, numerics)
    aggs: list[Column] = []
    for s in strings:
        aggs += string_counts(F.col(s), s)
    for n in numerics:
        aggs += numeric_state(df, n)
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    out: list[Column] = [F.col(k) for k in keys]
    for s in strings:
        out += [F.col(c) for c in string_figure_names(s)]
    for n in numerics:
        out += finish_numeric(n, specials=specials)
    return grouped.select(*out)


def ordered_join(value: Column, order_by: Sequence[Column], nulls_last_by_value: bool = False) -> Column:
    """Aggregate: the values joined with ", " in the given order, null as ``null``.

    Values are gathered with their sort keys, sorted once per group and joined;
    ties in the keys are broken by the value itself so the text is
    deterministic.
    """
    keys = list(order_by)
    if nulls_last_by_value:
        keys = keys + [value.isNull()]
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)] + [value.alias("v")]
    gathered = F.array_sort(F.collect_list(F.struct(*fields)))
    return F.array_join(F.transform(gathered, lambda e: e["v"]), SEPARATOR, NULL_TEXT)


def profile_summaries(
    df: DataFrame,
    strings: Sequence[str] = (),
    numerics: Sequence[str] = (),
    order_by: Sequence[str] | None = None,
    group_by: Sequence[str] | str | None = None,
    concat: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Profile rendered as one summary string per column, named ``<c>_agg``.

    String columns are concatenated in ``order_by`` order; without an order
    they are sorted by value with nulls last.  ``concat=False`` leaves the
    concatenation empty, which is the form to use on very large tables: the
    concatenated text of a column is a single cell and must fit one task.

    With an order, rows are first range-partitioned by the group and order
    keys, and each range partition is a chunk whose text is built by its own
    task (see ``operators.concat.chunked_summaries``); a group larger than
    one task spans several ranges.  ``ranges`` sets their number (the
    session's shuffle partitions by default).
    """
    keys = _names(group_by)
    if concat and order_by:
        from shardprofile.operators.concat import chunked_summaries

        n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = df.repartitionByRange(n, *keys, *order_by).withColumn("__range", F.spark_partition_id())
        return chunked_summaries(ranged, strings, numerics, list(order_by), chunk_by=[F.col("__range")], group_by=keys)
    df = with_number_parts(df, numerics)
    aggs: list[Column] = []
    order_cols = [F.col(c) for c in (order_by or [])]
    for s in strings:
        aggs += string_counts(F.col(s), s)
        if concat:
            aggs.append(
                ordered_join(F.col(s), order_cols, nulls_last_by_value=not order_by).alias(f"{s}__text")
            )
    for n in numerics:
        aggs += numeric_state(df, n)
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    figures = grouped.select(
        *[F.col(k) for k in keys],
        *[F.col(f"{s}__text") if concat else F.lit("").alias(f"{s}__text") for s in strings],
        *[F.col(c) for s in strings for c in string_figure_names(s)],
        *[c for n in numerics for c in finish_numeric(n)],
    )
    return figures.select(
        *[F.col(k) for k in keys],
        *[summary_of(s, "string") for s in strings],
        *[summary_of(n, "numeric") for n in numerics],
    )


def summary_of(name: str, kind: str, out: str | None = None) -> Column:
    """The summary string of a column from its figure columns."""
    out = out or f"{name}_agg"
    if kind == "string":
        return render.string_summary(
            F.col(f"{name}__text"), F.col(f"{name}_unique_count"), F.col(f"{name}_total_count")
        ).alias(out)
    return render.numeric_summary(
        F.col(f"{name}_sum"), F.col(f"{name}_avg"), F.col(f"{name}_min"),
        F.col(f"{name}_max"), F.col(f"{name}_count"),
    ).alias(out)


def record_count(df: DataFrame, group_by: Sequence[str] | str | None = None) -> DataFrame:
    """Number of rows, rows full of nulls included."""
    keys = _names(group_by)
    agg = F.count(F.lit(1)).alias("record_count")
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def empty_string_summary() -> str:
    return render.STRING_SUMMARY % ("", 0, 0)


def empty_numeric_summary() -> str:
    return render.NUMERIC_SUMMARY % ("0.00", "0.00", "null", "null", 0)


def with_empty_groups(
    groups: DataFrame,
    result: DataFrame,
    keys: Sequence[str],
    strings: Sequence[str] = (),
    numerics: Sequence[str] = (),
    summaries: bool = False,
) -> DataFrame:
    """Give every group of ``groups`` a row, groups without rows the empty profile.

    ``groups`` has one row per wanted group; ``result`` the profiles of the
    groups that have rows.  Both are one row per group, so the join is small.
    """
    joined = groups.select(*keys).join(result, list(keys), "left")
    out: list[Column] = [F.col(k) for k in keys]
    if summaries:
        out += [F.coalesce(F.col(f"{s}_agg"), F.lit(empty_string_summary())).alias(f"{s}_agg") for s in strings]
        out += [F.coalesce(F.col(f"{n}_agg"), F.lit(empty_numeric_summary())).alias(f"{n}_agg") for n in numerics]
        return joined.select(*out)
    for s in strings:
        out += [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in string_figure_names(s)]
    for n in numerics:
        out += [
            F.coalesce(F.col(f"{n}_sum"), F.lit(0.0)).alias(f"{n}_sum"),
            F.coalesce(F.col(f"{n}_avg"), F.lit(0.0)).alias(f"{n}_avg"),
            F.col(f"{n}_min"),
            F.col(f"{n}_max"),
            F.coalesce(F.col(f"{n}_count"), F.lit(0)).cast("bigint").alias(f"{n}_count"),
        ]
    return joined.select(*out)
