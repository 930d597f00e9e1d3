"""Column profiles as built-in Spark aggregates.

A profile is computed in two steps that Spark plans as partial and final
aggregation: a *state* (plain SQL columns that can be summed, min-ed and
max-ed again) and a *finish* that turns the state into the figures users see.
Because every state column merges with an ordinary aggregate, a profile of
shards merged later equals the profile of the whole table.

Numeric state of a column ``p``:

    p__n      rows whose text is a number (finite or special)
    p__fin    rows whose text is a finite decimal number
    p__decn   finite rows that the exact sums hold without loss
    p__dec    exact decimal sum of the smaller ones (null on overflow)
    p__big    exact sum of those too large for it (null on overflow)
    p__fsum   plain double sum (used only when the exact sum is unusable)
    p__min    minimum; Spark orders NaN above every number
    p__max    maximum; NaN here means the column holds a NaN

The string figures are the exact distinct count, where null is one value of
its own, and the total row count.  Distinct counts do not merge by adding, so
mergeable string state is kept as rows of distinct values (see ``partials``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardprofile.functions.numbers import (
    EXACT_TYPE,
    LARGEST_EXACT,
    exact_decimal,
    field_type,
    is_decimal_text,
    parse_number,
    parts_inputs,
)

NUMERIC_FIGURES = ("sum", "avg", "min", "max", "count")
STRING_FIGURES = ("unique_count", "total_count")
STATE_SUFFIXES = ("n", "fin", "decn", "dec", "big", "fsum", "min", "max")
EXACT_SUMS = ("dec", "big")

_INF = float("inf")


def numeric_inputs(df: DataFrame, name: str) -> tuple[Column, Column, Column]:
    """(value, exact decimal, is-finite flag) for a text or numeric column.

    Text columns use the ``__t_``/``__k_`` parts of ``with_number_parts``
    when ``df`` has them.
    """
    if isinstance(field_type(df, name), T.StringType) and f"__k_{name}" in df.columns:
        return parts_inputs(F.col(f"__t_{name}"), F.col(f"__k_{name}"))
    return value_inputs(F.col(name), isinstance(field_type(df, name), T.StringType))


def value_inputs(c: Column, text: bool) -> tuple[Column, Column, Column]:
    """(value, exact decimal, is-finite flag) of a column, read as numbers if ``text``."""
    if text:
        return parse_number(c), exact_decimal(c), is_decimal_text(c)
    v = c.cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != _INF)
    return v, F.when(finite, v.try_cast(EXACT_TYPE)), finite


def numeric_state_from_values(prefix: str, v: Column, dec: Column, finite: Column) -> list[Column]:
    """Aggregates giving the mergeable numeric state of one column."""
    # The shortest text of a double beyond the exact type's range is a whole number.
    big = F.when(finite & dec.isNull() & (F.abs(v) >= LARGEST_EXACT), v.try_cast("decimal(38,0)"))
    return [
        F.count(v).alias(f"{prefix}__n"),
        F.count(F.when(finite, 1)).alias(f"{prefix}__fin"),
        F.count(F.when(dec.isNotNull() | big.isNotNull(), 1)).alias(f"{prefix}__decn"),
        F.try_sum(F.coalesce(dec, F.lit(0).cast(EXACT_TYPE))).alias(f"{prefix}__dec"),
        F.try_sum(F.coalesce(big, F.lit(0).cast("decimal(38,0)"))).alias(f"{prefix}__big"),
        F.sum(v).alias(f"{prefix}__fsum"),
        F.min(v).alias(f"{prefix}__min"),
        F.max(v).alias(f"{prefix}__max"),
    ]


def numeric_state(df: DataFrame, name: str, prefix: str | None = None) -> list[Column]:
    """State aggregates of a column of ``df`` (text is parsed as numbers)."""
    v, dec, finite = numeric_inputs(df, name)
    return numeric_state_from_values(prefix or name, v, dec, finite)


def merged_exact_sum(part: Column, n: Column, window: WindowSpec | None = None) -> Column:
    """Sum of exact sums, null when a part with rows has none because it overflowed."""
    overflowed, total = F.max(part.isNull() & (n > 0)), F.try_sum(part)
    if window is not None:
        overflowed, total = overflowed.over(window), total.over(window)
    return F.when(~F.coalesce(overflowed, F.lit(False)), total)


def merge_numeric_state(prefix: str) -> list[Column]:
    """Aggregates that merge rows of numeric state into one state."""
    def s(k: str) -> Column:
        return F.col(f"{prefix}__{k}")

    return [
        F.sum(s("n")).alias(f"{prefix}__n"),
        F.sum(s("fin")).alias(f"{prefix}__fin"),
        F.sum(s("decn")).alias(f"{prefix}__decn"),
        *[merged_exact_sum(s(k), s("n")).alias(f"{prefix}__{k}") for k in EXACT_SUMS],
        F.sum(s("fsum")).alias(f"{prefix}__fsum"),
        F.min(s("min")).alias(f"{prefix}__min"),
        F.max(s("max")).alias(f"{prefix}__max"),
    ]


def state_columns(prefix: str) -> list[str]:
    return [f"{prefix}__{k}" for k in STATE_SUFFIXES]


def finish_numeric(prefix: str, out: str | None = None, specials: str = "propagate") -> list[Column]:
    """Figures of a numeric state stored in columns ``<prefix>__<part>``.

    Returns sum, avg, min, max and count aliased ``<out>_<figure>``; see
    ``finish_numeric_from``.
    """
    return finish_numeric_from(lambda k: F.col(f"{prefix}__{k}"), out or prefix, specials)


def finish_numeric_from(s: Callable[[str], Column], out: str | None, specials: str = "propagate") -> list[Column]:
    """Figures sum, avg, min, max, count from state parts given by ``s``.

    The sum is the exact decimal sum rounded to the nearest double whenever
    every finite value fit the decimal type, so it does not depend on how
    rows were split; otherwise it is the plain double sum.  With
    ``specials="propagate"`` a NaN makes sum, avg, min and max NaN and
    infinities follow double arithmetic; with ``specials="null"`` the sum and
    average of a column holding NaN or infinity are null.  Figures are
    aliased ``<out>_<figure>``, or just ``<figure>`` when ``out`` is None.
    """
    n = F.coalesce(s("n"), F.lit(0)).cast("bigint")
    has_nan = F.coalesce(F.isnan(s("max")), F.lit(False))
    pos_inf = F.coalesce(s("max") == _INF, F.lit(False))
    neg_inf = F.coalesce(s("min") == -_INF, F.lit(False))
    exact_ok = (s("decn") == s("fin")) & s("dec").isNotNull() & s("big").isNotNull()
    finite_sum = F.when(exact_ok, s("dec").cast("double") + s("big").cast("double")).otherwise(s("fsum"))
    if specials == "propagate":
        total = (
            F.when(n == 0, F.lit(0.0))
            .when(has_nan | (pos_inf & neg_inf), F.lit(float("nan")))
            .when(pos_inf, F.lit(_INF))
            .when(neg_inf, F.lit(-_INF))
            .otherwise(finite_sum)
        )
    elif specials == "null":
        total = (
            F.when(n == 0, F.lit(0.0))
            .when(has_nan | pos_inf | neg_inf, F.lit(None).cast("double"))
            .otherwise(finite_sum)
        )
    else:
        raise ValueError(f"unknown specials mode {specials!r}")
    # Decimal division keeps 27 fraction digits of a small sum and 18 of a large one, enough to round once.
    rows = n.try_cast("decimal(10,0)")
    exact_avg = F.coalesce(
        F.try_divide(s("dec").try_cast("decimal(29,18)"), rows), F.try_divide(s("dec").try_cast("decimal(38,18)"), rows),
        F.try_divide(s("dec").try_cast("decimal(38,18)"), n.cast("decimal(19,0)")),  # from 10 billion rows on
    ).cast("double")
    use_exact = exact_ok & (s("big") == 0) & (F.abs(exact_avg) > 1e-10) & ~(has_nan | pos_inf | neg_inf)
    avg = F.when(n == 0, F.lit(0.0)).when(use_exact, exact_avg).otherwise(total / n)
    lo = F.when(has_nan, F.lit(float("nan"))).otherwise(s("min"))

    def name(k: str) -> str:
        return f"{out}_{k}" if out else k

    return [
        total.alias(name("sum")),
        avg.alias(name("avg")),
        lo.alias(name("min")),
        s("max").alias(name("max")),
        n.alias(name("count")),
    ]


def string_counts(c: Column, prefix: str) -> list[Column]:
    """Exact distinct count (null is one value) and total row count."""
    return [
        (F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0)))
        .cast("bigint")
        .alias(f"{prefix}_unique_count"),
        F.count(F.lit(1)).alias(f"{prefix}_total_count"),
    ]


def numeric_figure_names(prefix: str) -> list[str]:
    return [f"{prefix}_{k}" for k in NUMERIC_FIGURES]


def string_figure_names(prefix: str) -> list[str]:
    return [f"{prefix}_{k}" for k in STRING_FIGURES]
