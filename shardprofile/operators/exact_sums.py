"""Sums and averages that are exact for any numbers and any split of the rows.

Every number is taken at the decimal value of its text.  Short plain numbers are
added as decimals.  All others are cut into groups of 15 digits at fixed decimal
places, and groups of one place are added together, so a sum needs no more
digits for 1e300 beside 1e-300 than for either.  Sum and average are rounded
once, at the very end, to the nearest double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.functions.numbers import DECIMAL_TEXT, trimmed

GROUP = 15  # digits added together
UNIT = 10**GROUP
SHORT_TEXT = r"^[+-]?[0-9]{1,9}(\.[0-9]{0,9})?$"
SHORT_SCALE = 9
MOST_EXPONENT = 5000  # a text beyond it is zero or infinite as a double
WHOLE = "decimal(38,0)"


def digit_groups(text: Column) -> Column:
    """array<struct<place, amount>>: a decimal text as a sum of ``amount * 10^(15 * place)``."""
    mantissa = F.regexp_replace(text, "[eE].*$", "")
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    scale = exponent - F.char_length(F.regexp_replace(mantissa, r"^[^.]*\.?", ""))
    place = F.floor(scale / GROUP).cast("int")
    digits = F.concat(F.regexp_replace(mantissa, "[^0-9]", ""), F.repeat(F.lit("0"), scale - place * GROUP))
    count = F.ceil(F.char_length(digits) / GROUP).cast("int")
    full = F.lpad(digits, count * GROUP, "0")
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.struct(
        (place + k).alias("place"), (sign * F.substring(full, (count - 1 - k) * GROUP + 1, F.lit(GROUP)).cast("bigint")).cast("decimal(28,0)").alias("amount"),
    ))


def _carried(totals: Column, low: Column, high: Column, sign: int) -> Column:
    """Digit groups from low to high places after carrying, with what is carried beyond them."""
    def step(state: Column, place: Column) -> Column:
        total = (F.coalesce(F.try_element_at(totals, place), F.lit(0).cast(WHOLE)) * sign + state["carry"]).cast(WHOLE)
        rest = F.pmod(total, F.lit(UNIT).cast(WHOLE))
        return F.struct(
            F.call_function("div", total - rest, F.lit(UNIT).cast(WHOLE)).cast("bigint").alias("carry"),
            F.concat(state["groups"], F.array(rest.cast("bigint"))).alias("groups"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("carry"), F.array().cast("array<bigint>").alias("groups"))
    return F.aggregate(F.sequence(low, high + 2), start, step)


def _as_double(groups: Column, exponent: Column, last: Column | None = None) -> Column:
    """The double nearest to digit groups given from high to low, times a power of ten; ``last`` is one more digit."""
    text = F.array_join(F.transform(groups, lambda g: F.lpad(g.cast("string"), GROUP, "0")), "")
    return F.concat(text, F.lit("") if last is None else last, F.lit("e"), exponent.cast("string")).cast("double")


def _divided(groups: Column, n: Column) -> Column:
    """Digit groups, from high to low, of a number divided by ``n``, and the remainder."""
    def step(state: Column, group: Column) -> Column:
        dividend = (state["rest"].cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(17,0)") + group).cast(WHOLE)
        rest = F.pmod(dividend, n.cast(WHOLE))
        return F.struct(
            rest.cast("bigint").alias("rest"),
            F.concat(state["groups"], F.array(F.call_function("div", dividend - rest, n.cast(WHOLE)).cast("bigint"))).alias("groups"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("rest"), F.array().cast("array<bigint>").alias("groups"))
    return F.aggregate(groups, start, step)


def exact_sums(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """(group_by..., column, sum, avg) over the finite numbers of text ``columns``.

    A group and column without any such number has no row.  Texts below
    1e-5000 count as numbers of value zero.
    """
    keys = [*group_by, "column"]
    texts = df.select(*group_by, F.explode(F.array(*(F.struct(F.lit(c).alias("column"), trimmed(F.col(c)).alias("text")) for c in columns))).alias("cell"))
    texts = texts.select(*group_by, "cell.*").where(F.col("text").rlike(DECIMAL_TEXT))
    texts = texts.where(F.abs(F.col("text").try_cast("double")) < float("inf"))
    short = F.col("text").rlike(SHORT_TEXT)
    size = F.abs(F.coalesce(F.regexp_extract("text", r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.when(F.col("text").rlike("[eE]"), MOST_EXPONENT).otherwise(0)))
    nothing = F.array(F.struct(F.lit(0).alias("place"), F.lit(0).cast("decimal(28,0)").alias("amount")))
    long_groups = F.when(~short, F.when(size < MOST_EXPONENT, digit_groups(F.col("text"))).otherwise(nothing))
    parts = texts.select(*keys, F.when(short, F.col("text").cast(f"decimal(28,{SHORT_SCALE})")).alias("short"), F.posexplode_outer(long_groups).alias("nth", "part"))
    added = parts.groupBy(*keys, "part.place").agg(
        F.sum("short").alias("short"), F.sum("part.amount").alias("amount"), F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("n")
    )
    # The sum of the short numbers is itself a number text, cut like the others.
    own = F.array(F.struct("place", F.col("amount").cast(WHOLE).alias("amount")))
    pieces = F.when(F.col("short").isNull(), own).otherwise(digit_groups(F.col("short").cast("string")))
    cut = added.select(*keys, F.posexplode(pieces).alias("nth", "piece"), "n")
    places = cut.groupBy(*keys, "piece.place").agg(F.sum(F.col("piece.amount")).cast(WHOLE).alias("amount"), F.sum(F.when(F.col("nth") == 0, F.col("n")).otherwise(0)).alias("n"))
    whole = places.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "amount"))).alias("totals"), F.min("place").alias("low"), F.max("place").alias("high"), F.sum("n").alias("n")
    )
    totals, low, high = F.col("totals"), F.col("low"), F.col("high")
    signed = whole.withColumns({"up": _carried(totals, low, high, 1), "down": _carried(totals, low, high, -1)})
    negative = F.col("up.carry") < 0
    found = signed.select(
        *keys, "low", "n", F.when(negative, -1.0).otherwise(1.0).alias("sign"),
        F.reverse(F.when(negative, F.col("down.groups")).otherwise(F.col("up.groups"))).alias("groups"),
    )
    # Three more groups of digits and a last one for the remainder decide every rounding.
    divided = found.withColumn("share", _divided(F.concat("groups", F.array(*[F.lit(0).cast("bigint")] * 3)), F.col("n")))
    rest = F.when(F.col("share.rest") > 0, "1").otherwise("0")
    return divided.select(
        *keys, (F.col("sign") * _as_double(F.col("groups"), F.col("low") * GROUP)).alias("sum"),
        (F.col("sign") * _as_double(F.col("share.groups"), (F.col("low") - 3) * GROUP - 1, rest)).alias("avg"),
    )
