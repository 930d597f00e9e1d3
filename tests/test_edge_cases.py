"""Edge semantics of profiles, number reading, rendering and CSV lines.

All inputs are small rows built here; names and numbers are made up.
"""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from shardprofile.functions.numbers import parse_number
from shardprofile.operators.profile import profile, profile_summaries
from shardprofile.sources import csv_text


def summaries_of(spark, values, kind):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v string")
    if kind == "string":
        out = profile_summaries(df, ["v"], [], order_by=["k"])
    else:
        out = profile_summaries(df, [], ["v"])
    return out.collect()[0][0]


@pytest.mark.parametrize(
    "values,expected",
    [
        (["-5", "-2"], "Sum: -7.00 | Avg: -3.50 | Min: -5.00 | Max: -2.00 | Count: 2"),
        ([], "Sum: 0.00 | Avg: 0.00 | Min: null | Max: null | Count: 0"),
        (["1", "n/a", None, "3"], "Sum: 4.00 | Avg: 2.00 | Min: 1.00 | Max: 3.00 | Count: 2"),
        (["1", "NaN"], "Sum: NaN | Avg: NaN | Min: NaN | Max: NaN | Count: 2"),
        (["0.125"], "Sum: 0.13 | Avg: 0.13 | Min: 0.13 | Max: 0.13 | Count: 1"),
        (["Infinity", "1"], "Sum: Infinity | Avg: Infinity | Min: 1.00 | Max: Infinity | Count: 2"),
        (["-inf", "Infinity"], "Sum: NaN | Avg: NaN | Min: -Infinity | Max: Infinity | Count: 2"),
        ([" 42 ", "52.3e3", "+1", ".5", "42."], "Sum: 52385.50 | Avg: 10477.10 | Min: 0.50 | Max: 52300.00 | Count: 5"),
    ],
)
def test_numeric_summary(spark, values, expected):
    assert summaries_of(spark, values, "numeric") == expected


@pytest.mark.parametrize(
    "values,expected",
    [
        ([], "Concatenated:  | Unique Count: 0 | Total Count: 0"),
        (["a", None, "null", None], "Concatenated: a, null, null, null | Unique Count: 3 | Total Count: 4"),
        (["", "a"], "Concatenated: , a | Unique Count: 2 | Total Count: 2"),
        (["b", "a", "b", "A"], "Concatenated: b, a, b, A | Unique Count: 3 | Total Count: 4"),
        (["x ", "x", "é", "é"], "Concatenated: x , x, é, é | Unique Count: 4 | Total Count: 4"),
    ],
)
def test_string_summary(spark, values, expected):
    assert summaries_of(spark, values, "string") == expected


@pytest.mark.parametrize(
    "text,value",
    [
        (" 42 ", 42.0), ("52.3e3", 52300.0), ("-5", -5.0), ("+46", 46.0), (".5", 0.5), ("42.", 42.0),
        ("1E2", 100.0), ("\t7\t", 7.0), ("NaN", math.nan), ("inf", math.inf), ("-Infinity", -math.inf),
        ("n/a", None), ("$52,000", None), ("52 000", None), ("", None), ("   ", None), (None, None),
        ("12d", None), ("0x1p3", None), ("1_000", None), ("1.2.3", None), ("1O", None), ("e5", None),
    ],
)
def test_number_reading(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"))).collect()[0][0]
    if value is None:
        assert got is None
    elif math.isnan(value):
        assert math.isnan(got)
    else:
        assert got == value


def half_up(x: float) -> str:
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def scan(spark, lines):
    """Rows of csv_text.scan_lines over one made-up file's lines."""
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "file_id long, line_no long, line string")
    return [tuple(r)[2:] for r in csv_text.scan_lines(df).orderBy("line_no").collect()]


def test_csv_line_rules(spark):
    rows = scan(spark, [
        "Name,age,salary",
        ",3,4",
        '"",3,4',
        '"Lee, Bo",7,8',
        "Short,9",
        "Long,1,2,3",
        "",
        "  Spaced  ,1,2",
        'Quote ""inner"",1,2',
        '"Say ""hi""",1,2\r',
        "\r",
        "Trail,1,",
    ])
    assert rows == [
        (None, "3", "4"),
        (None, "3", "4"),
        ("Lee, Bo", "7", "8"),
        ("Short", "9", None),
        ("Long", "1", "2"),
        ("  Spaced  ", "1", "2"),
        ('Quote ""inner""', "1", "2"),
        ('Say "hi"', "1", "2"),
        ("Trail", "1", None),
    ]


def test_header_only_file_gives_no_rows(spark):
    assert scan(spark, ["Name,age,salary"]) == []


def test_header_check(spark):
    headers = ["Name,age,salary", "NAME,AGE,SALARY\r", "\ufeffName,age,salary", "Name, age, salary",
               "Name,salary,age", "Name,age,salary,dept"]
    df = spark.createDataFrame([(i, 1, h) for i, h in enumerate(headers)], "file_id long, line_no long, line string")
    got = {r.file_id: r.passes for r in csv_text.header_check(df).collect()}
    assert got == {0: True, 1: True, 2: True, 3: False, 4: False, 5: False}


def test_fields_by_header_names(spark):
    lines = [(1, 1, "Name,salary,age"), (1, 2, "Ada,100,30"), (2, 1, " AGE ,name,x,name"), (2, 2, "40,Bo,z,Cy")]
    df = spark.createDataFrame(lines, "file_id long, line_no long, line string")
    got = sorted(tuple(r) for r in csv_text.scan_lines_by_header(df).collect())
    assert got == [(1, 2, "Ada", "30", "100"), (2, 2, "Bo", "40", None)]


def test_irregular_lines_count_fields(spark):
    lines = ["Name,age,salary", "a,1,2", "a,1,", "a,1", '"x,y",1,2,3', ""]
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "file_id long, line_no long, line string")
    got = sorted((r.line_no, r.n_fields) for r in csv_text.irregular_lines(df).collect())
    assert got == [(4, 2), (5, 4)]


def test_counts_are_64_bit(spark):
    df = spark.createDataFrame([("a", "1")], "name string, age string")
    types = dict(profile(df, ["name"], ["age"]).dtypes)
    assert types["name_unique_count"] == "bigint"
    assert types["name_total_count"] == "bigint"
    assert types["age_count"] == "bigint"


def test_profile_column_functions_mix_in_one_aggregation(spark):
    from shardprofile.functions.profiles import numeric_profile, numeric_summary, string_profile, string_summary

    df = spark.createDataFrame(
        [(1, "Ada", "30", 1000.5), (2, "Bo", "n/a", 2000.0), (3, "Ada", "50", None)],
        "k long, name string, age string, salary double",
    )
    row = df.agg(
        string_profile("name", order_by=["k"]).alias("name"),
        numeric_profile("age").alias("age"),
        numeric_profile("salary", text=False).alias("salary"),
        string_summary("name", order_by=["k"]).alias("name_agg"),
        numeric_summary("age").alias("age_agg"),
        F.count(F.lit(1)).alias("rows"),
    ).collect()[0]
    assert tuple(row["name"]) == ("Ada, Bo, Ada", 2, 3)
    assert tuple(row["age"]) == (80.0, 40.0, 30.0, 50.0, 2)
    assert tuple(row["salary"]) == (3000.5, 1500.25, 1000.5, 2000.0, 2)
    assert row["name_agg"] == "Concatenated: Ada, Bo, Ada | Unique Count: 2 | Total Count: 3"
    assert row["age_agg"] == "Sum: 80.00 | Avg: 40.00 | Min: 30.00 | Max: 50.00 | Count: 2"
    assert row["rows"] == 3


def python_number(text):
    """The number rule spelled in plain Python, for comparison."""
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    if re.fullmatch(r"[+-]?(inf|infinity)|nan", t.lower()):
        return float(t.lower())
    return None


def test_number_reading_matches_plain_python_on_random_texts(spark):
    rng = random.Random(11)
    pieces = ["1", "23", "0", ".", "e", "E", "-", "+", " ", "\t", "5", "x", ",", "inf", "nan", "9e", "07"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.v for r in df.select("i", parse_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        want = python_number(t)
        if want is None:
            assert got[i] is None, (t, got[i])
        elif math.isnan(want):
            assert math.isnan(got[i]), t
        else:
            assert got[i] == want, (t, got[i], want)


def test_profile_can_fail_on_missing_or_bad_numbers(spark):
    df = spark.createDataFrame([("1",), ("2",)], "v string")
    assert profile(df, [], ["v"], on_bad="error").collect()[0].v_count == 2
    bad = spark.createDataFrame([("1",), (None,), ("3",)], "v string")
    with pytest.raises(Exception, match="column v"):
        profile(bad, [], ["v"], on_bad="error").collect()
