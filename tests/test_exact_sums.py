"""Sums, averages and merges against exact fractions, for one shard and for many."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from shardprofile.operators.aggregates import finish_numeric
from shardprofile.operators.exact_sums import exact_sums
from shardprofile.plans.people import exact_people_figures

CASES = {
    "sum beyond one shard's decimal": ["6e28", "6e28", "5"],
    "many small fractions": ["0.0000000004"] * 1000,
    "average rounded once": ["0.025"] * 5 + ["0.025"],
    "thirds": ["1", "0", "0"],
    "mixed signs": ["-12345678901.25", "0.1", "0.2", "1e3"],
}


def number_texts(rng, n, low, high):
    """Made-up number texts of every length and notation, magnitudes from 10^low to 10^high."""
    found = []
    for _ in range(n):
        digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 40)))
        cut = rng.randint(0, len(digits))
        text = digits[:cut] + (f".{digits[cut:]}" if cut == 0 or rng.random() < 0.7 else digits[cut:])
        found.append(rng.choice(["", "-", "+"]) + text + f"e{rng.randint(low, high) - cut}")
    return found


def test_sums_are_exact_over_all_magnitudes(spark):
    rng = random.Random(3)
    columns = {
        "tenths": ["0.1"] * 10 + ["1e-19"], "large": ["100000000000000008000"] * 5, "cancel": ["1e300", "-1e300", " 2e-300 ", "n/a", None],
        "zero": ["-5", "5.000"], "negative": ["-0.025"] * 7, "none": ["x", "NaN", "Infinity", "1e400"], "tiny": ["1e-320", "4.9e-324", "1e-99999999999"],
        "ties": ["9007199254740992", "1"], "above ties": ["9007199254740992", "1", "1e-290"],
        "wide": number_texts(rng, 300, -300, 300), "narrow": number_texts(rng, 300, -3, 12), "plain": [f"{rng.randint(-10**9, 10**9) / 100}" for _ in range(500)],
    }
    rows = [(name, t) for name, texts in columns.items() for t in texts]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, x string")
    for split in (1, 7):
        got = {r["g"]: r for r in exact_sums(df.repartition(split), ["x"], ["g"]).collect()}
        assert set(got) == set(columns) - {"none"}
        for name in got:
            numbers = [Fraction(t.strip()) if "99999" not in t else Fraction(0) for t in columns[name] if t not in ("n/a", None)]
            assert got[name]["sum"] == float(sum(numbers)), name
            assert got[name]["avg"] == float(sum(numbers) / len(numbers)), name


def test_exact_people_figures_keep_rules_for_missing_numbers(spark):
    rows = [("a", "0.1", "NaN"), ("b", "0.2", "1"), ("c", "1e-19", None)]
    row = exact_people_figures(spark.createDataFrame(rows, "name string, age string, salary string")).first()
    assert row["age_sum"] == float(Fraction("0.3") + Fraction("1e-19")) and row["age_count"] == 3
    assert row["salary_sum"] is None and row["salary_avg"] is None
    empty = exact_people_figures(spark.createDataFrame([], "name string, age string, salary string")).first()
    assert empty["age_sum"] == 0 and empty["age_avg"] == 0 and empty["age_min"] is None


def test_average_of_more_rows_than_ten_digits_count(spark):
    rows = 30_000_000_000
    state = {"n": rows, "fin": rows, "decn": rows, "dec": Decimal("10000000000000.1"), "big": Decimal(0), "fsum": 0.0, "min": 1.0, "max": 1.0}
    types = {"dec": "decimal(38,18)", "big": "decimal(38,0)", "fsum": "double", "min": "double", "max": "double"}
    df = spark.createDataFrame([tuple(state.values())], ", ".join(f"x__{k} {types.get(k, 'bigint')}" for k in state))
    assert df.select(*finish_numeric("x")).first()["x_avg"] == float(Fraction("10000000000000.1") / rows)
