"""Building blocks of the reference SQL that states what the jobs return.

Each job module keeps, beside its code, a DuckDB-dialect SQL constant for the
jobs whose result plain SQL can state.  The tests run that SQL over the same
tables and compare.  These helpers spell the shared rules once: reading a
number from text, exact sums, NaN and infinity handling, distinct counts
with null as a value, and two-decimal rendering.
"""

from __future__ import annotations

DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL_TEXT = r"[+-]?(inf|infinity)|nan"
EXACT = "DECIMAL(38,9)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def num(x: str) -> str:
    """The double read from text ``x``, null when it is no number."""
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_TEXT}') OR regexp_full_match(lower({t}), '{SPECIAL_TEXT}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def dec(x: str) -> str:
    """The exact decimal of a finite number text, null otherwise."""
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_TEXT}') THEN TRY_CAST({t} AS {EXACT}) END)"


def bad(x: str) -> str:
    """Text that is present but no number."""
    t = trim(x)
    return (
        f"({x} IS NOT NULL AND length({t}) > 0 AND NOT (regexp_full_match({t}, '{DECIMAL_TEXT}') "
        f"OR regexp_full_match(lower({t}), '{SPECIAL_TEXT}')))"
    )


def typed_inputs(cols: list[str]) -> str:
    """Select-list adding ``<c>_v`` (double) and ``<c>_d`` (decimal) per column."""
    return ", ".join(f"{num(c)} AS {c}_v, {dec(c)} AS {c}_d" for c in cols)


def numeric_figures(c: str, specials: str = "propagate") -> str:
    """Aggregates sum, avg, min, max, count of ``<c>_v`` / ``<c>_d``."""
    v, d = f"{c}_v", f"{c}_d"
    n = f"count({v})"
    nan = f"coalesce(isnan(max({v})), false)"
    pinf = f"coalesce(max({v}) = 'inf'::DOUBLE, false)"
    ninf = f"coalesce(min({v}) = '-inf'::DOUBLE, false)"
    if specials == "propagate":
        total = (
            f"(CASE WHEN {n} = 0 THEN 0.0 WHEN {nan} OR ({pinf} AND {ninf}) THEN 'nan'::DOUBLE "
            f"WHEN {pinf} THEN 'inf'::DOUBLE WHEN {ninf} THEN '-inf'::DOUBLE ELSE sum({d})::DOUBLE END)"
        )
    else:
        total = f"(CASE WHEN {n} = 0 THEN 0.0 WHEN {nan} OR {pinf} OR {ninf} THEN NULL ELSE sum({d})::DOUBLE END)"
    return (
        f"{total} AS {c}_sum, "
        f"(CASE WHEN {n} = 0 THEN 0.0 ELSE {total} / {n} END) AS {c}_avg, "
        f"(CASE WHEN {nan} THEN 'nan'::DOUBLE ELSE min({v}) END) AS {c}_min, "
        f"max({v}) AS {c}_max, "
        f"{n}::BIGINT AS {c}_count"
    )


def unique_count(c: str) -> str:
    return f"(count(DISTINCT {c}) + coalesce(max(({c} IS NULL)::INT), 0))::BIGINT"


def string_figures(c: str, out: str | None = None) -> str:
    out = out or c
    return f"{unique_count(c)} AS {out}_unique_count, count(*)::BIGINT AS {out}_total_count"


def people_figures() -> str:
    return f"{string_figures('name')}, {numeric_figures('age')}, {numeric_figures('salary')}"


def two_decimals(x: str) -> str:
    """Render a double with two decimals, rounded half up; null, NaN, infinities by name."""
    return (
        f"(CASE WHEN {x} IS NULL THEN 'null' WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'inf'::DOUBLE THEN 'Infinity' WHEN {x} = '-inf'::DOUBLE THEN '-Infinity' "
        f"ELSE {x}::VARCHAR::DECIMAL(38,2)::VARCHAR END)"
    )


def numeric_summary(c: str) -> str:
    """Summary string from the figure columns ``<c>_sum`` ... ``<c>_count``."""
    return (
        f"'Sum: ' || {two_decimals(c + '_sum')} || ' | Avg: ' || {two_decimals(c + '_avg')} || "
        f"' | Min: ' || {two_decimals(c + '_min')} || ' | Max: ' || {two_decimals(c + '_max')} || "
        f"' | Count: ' || {c}_count::VARCHAR"
    )


def string_summary(c: str) -> str:
    """Summary string from ``<c>_text``, ``<c>_unique_count``, ``<c>_total_count``."""
    return (
        f"'Concatenated: ' || coalesce({c}_text, '') || ' | Unique Count: ' || {c}_unique_count::VARCHAR || "
        f"' | Total Count: ' || {c}_total_count::VARCHAR"
    )


def concat(c: str, order: str) -> str:
    return f"string_agg(coalesce({c}, 'null'), ', ' ORDER BY {order})"
