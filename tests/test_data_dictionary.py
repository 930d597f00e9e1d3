"""Dictionary jobs against their reference SQL, and quantiles against sorted lists."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shardprofile.operators.quantiles import exact_quantiles, most_frequent
from shardprofile.plans import data_dictionary as d
from tests.conftest import assert_same, duck

CASES = [
    (d.dataset_dictionary, d.DATASET_DICTIONARY_SQL), (d.numeric_outliers, d.NUMERIC_OUTLIERS_SQL),
    (d.column_formats, d.COLUMN_FORMATS_SQL), (d.catalogue_draft, d.CATALOGUE_DRAFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


def test_quantiles_are_members_at_the_exact_rank(spark):
    rng = random.Random(1)
    rows = {g: [float(rng.randint(0, 40)) for _ in range(n)] + [float("inf")] * (g == "many") for g, n in (("one", 1), ("two", 2), ("many", 997))}
    counted = spark.createDataFrame([(g, v, n) for g, vs in rows.items() for v, n in Counter(vs).items()], "g string, value double, n long")
    percents = {"least": 0, "q1": 25, "half": 50, "most": 100}
    got = {r["g"]: r for r in exact_quantiles(counted, ["g"], {k: p for k, p in percents.items() if p}).collect()}
    for g, values in rows.items():
        values.sort()
        for name, p in percents.items():
            if p:
                assert got[g][name] == values[-(-len(values) * p // 100) - 1]
    assert exact_quantiles(counted.limit(0), ["g"], percents).count() == 0


def test_frequent_values_are_cut_in_every_task_before_they_move(spark):
    values = [("a", v, n) for v, n in (("z", 5), ("y", 5), ("x", 1), ("w", 9))]
    frame = spark.createDataFrame(values, "g string, value string, n long")
    found = most_frequent(frame, ["g"], 3, "top")
    assert found.first()["top"] == ["w", "y", "z"]
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_formats_keep_everything_but_letters_and_digits(spark):
    texts = {"DEV-00016": "A-99999", "Lager München": "Aa Aa", "": "", "x²_٣日本 ǅ": "a²_9a a"}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in frame.select("t", d.value_format(F.col("t"))).collect()} == texts
