"""Reading numbers from text, JVM-side.

A text is a number when, after trimming white space, it is an optional sign
and digits with an optional fraction (or a fraction alone) and an optional
exponent, or one of NaN, Inf and Infinity in any case.  Everything else,
including empty text and null, is no number.  Java's own double parser accepts
more (``12d``, ``0x1p3``), so the pattern is checked before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal notation: sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The part of it that the exact decimal type holds without loss, and most numbers.
PLAIN_TEXT = r"^[+-]?[0-9]{1,20}(\.[0-9]{0,18})?$"
# Special values of floating point, in any case; infinity may carry a sign.
SPECIAL_TEXT = r"^(?i)([+-]?(inf|infinity)|nan)$"

# Scale of the decimal used for exact sums: texts with up to this many
# fraction digits are summed without any rounding.
EXACT_SCALE = 18
EXACT_TYPE = f"decimal(38,{EXACT_SCALE})"
LARGEST_EXACT = 1e19


# White space trimmed from number texts and header names: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Kinds of number text, as computed once per value by ``number_kind``.
NOT_A_NUMBER, SPECIAL, DECIMAL, PLAIN = 0, 1, 2, 3


def trimmed(text: Column) -> Column:
    """The text without leading and trailing white space."""
    return F.trim(text, F.lit(WHITE_SPACE))


def number_kind(t: Column) -> Column:
    """PLAIN, other DECIMAL, SPECIAL or NOT_A_NUMBER for an already trimmed text."""
    return (
        F.when(t.rlike(PLAIN_TEXT), F.lit(PLAIN))
        .when(t.rlike(DECIMAL_TEXT), F.lit(DECIMAL))
        .when(t.rlike(SPECIAL_TEXT), F.lit(SPECIAL))
        .otherwise(F.lit(NOT_A_NUMBER))
    )


def field_type(df: DataFrame, name: str) -> T.DataType:
    """Type of column ``name``, found ignoring case as Spark resolves names."""
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f.dataType
    raise KeyError(f"no column {name!r} among {df.columns}")


def with_number_parts(df: DataFrame, names) -> DataFrame:
    """Add ``__t_<c>`` (trimmed text) and ``__k_<c>`` (its kind) for text columns.

    Computing them once in a projection keeps the aggregates that read a
    column's number, exact decimal and finiteness from trimming and matching
    the same text several times per row.
    """
    text = [n for n in names if isinstance(field_type(df, n), T.StringType) and f"__k_{n}" not in df.columns]
    if not text:
        return df
    df = df.select("*", *[trimmed(F.col(n)).alias(f"__t_{n}") for n in text])
    return df.select("*", *[number_kind(F.col(f"__t_{n}")).alias(f"__k_{n}") for n in text])


def parts_inputs(t: Column, kind: Column) -> tuple[Column, Column, Column]:
    """(double value, exact decimal, is-finite flag) from trimmed text and kind."""
    return (
        F.when(kind != NOT_A_NUMBER, t.try_cast("double")),
        F.when(kind == PLAIN, t.try_cast(EXACT_TYPE)).when(kind == DECIMAL, _lossless(t)),
        kind >= DECIMAL,
    )


def is_decimal_text(text: Column) -> Column:
    """True when the text is a finite number in decimal notation."""
    return F.coalesce(trimmed(text).rlike(DECIMAL_TEXT), F.lit(False))


def is_number_text(text: Column) -> Column:
    """True when the text reads as a number (finite or special)."""
    t = trimmed(text)
    return F.coalesce(t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_TEXT), F.lit(False))


def parse_number(text: Column) -> Column:
    """The nearest double of a number text, null where the text is no number."""
    t = trimmed(text)
    return F.when(number_kind(t) != NOT_A_NUMBER, t.try_cast("double"))


def exact_decimal(text: Column) -> Column:
    """The exact decimal value of a finite number text, null otherwise.

    Values that the decimal type cannot hold without loss are null as well;
    callers compare counts to tell such values from missing ones.
    """
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_TEXT), _lossless(t))


def _lossless(number_text: Column) -> Column:
    """The exact decimal of a number text, null when it is another double than the text."""
    exact = number_text.try_cast(EXACT_TYPE)
    return F.when(exact.cast("double") == number_text.try_cast("double"), exact)


def is_bad_number_text(text: Column) -> Column:
    """Text that is present (not null, not blank) but no number."""
    t = trimmed(text)
    return (
        text.isNotNull()
        & (F.length(t) > 0)
        & ~(t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_TEXT))
    )


def require_numbers(df: DataFrame, names, row_key: str | None = None) -> DataFrame:
    """``df`` with each named text column checked: a missing or bad number fails the job.

    The error names the column (and the row's ``row_key`` value when given);
    the check runs inside the scan, so the job stops at the first bad value
    it meets.
    """
    checked = []
    for c in df.columns:
        if c in names:
            where = F.lit("") if row_key is None else F.concat(F.lit(f", {row_key} "), F.col(row_key).cast("string"))
            message = F.concat(F.lit(f"column {c} holds a missing or non-numeric value"), where)
            checked.append(F.when(is_number_text(F.col(c)), F.col(c)).otherwise(F.raise_error(message)).alias(c))
        else:
            checked.append(F.col(c))
    return df.select(*checked)
