"""Standard spellings against a plain loop, and the cases that Unicode makes hard."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shardprofile.plans import names
from shardprofile.sources.tables import person_records


def expected(values: list) -> list[tuple]:
    groups = defaultdict(list)
    for name, n in Counter(v for v in values if v is not None).items():
        if names.name_key(name):
            groups[names.name_key(name)].append((name, n))
    return sorted(
        (name, n, min(group, key=lambda g: (-g[1], g[0]))[0]) for group in groups.values() if len(group) > 1 for name, n in group
    )


def test_spellings_of_one_name(spark):
    same = [("Zoë", "ZOË"), ("Strauß", "STRAUSS"), (" Ada\t Reed ", "ada reed"), ("ΣΊΣΥΦΟΣ", "σίσυφος")]
    assert all(names.name_key(a) == names.name_key(b) for a, b in same)
    assert names.name_key("Zoë") != names.name_key("Zoe")
    values = ["Bo", "bo", "bo", "BO", "Cy", "CY", "Di", None, "", "  ", "null"]
    got = names.spellings(spark.createDataFrame([(v,) for v in values], "name string"))
    want = [("BO", 1, "bo"), ("Bo", 1, "bo"), ("CY", 1, "CY"), ("Cy", 1, "CY"), ("bo", 2, "bo")]
    assert sorted(tuple(r) for r in got.collect()) == want == expected(values)


def test_records_are_written_with_standard_names(spark, tables, tmp_path):
    found = names.standard_people_names(spark, tables, f"{tmp_path}/out")
    people = person_records(spark, tables).dropDuplicates(["record_id"])
    before = {r["record_id"]: r["name"] for r in people.select("record_id", "name").collect()}
    got = sorted(tuple(r) for r in found.collect())
    assert got == expected(list(before.values()))
    standard = {name: to for name, _, to in got}
    after = spark.read.parquet(f"{tmp_path}/out/people")
    assert after.columns == people.columns
    assert {r["record_id"]: r["name"] for r in after.select("record_id", F.col("name")).collect()} == {k: standard.get(v, v) for k, v in before.items()}
