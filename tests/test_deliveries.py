"""Repeated deliveries against reference SQL and against plain bags of rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from shardprofile.plans import deliveries as d
from tests.conftest import assert_same, duck


def write_tables(spark, folder, records, files):
    spark.createDataFrame(records, "record_id long, file_id long, line_no long, name string, age string, salary string").write.parquet(f"{folder}/person_records.parquet")
    spark.createDataFrame(files, "file_id long, path string, landed_at timestamp").write.parquet(f"{folder}/source_files.parquet")


def test_changes_match_reference_sql(spark, tables):
    assert_same(d.redelivery_changes(spark, tables), duck(tables), d.REDELIVERY_CHANGES_SQL)


def test_rows_match_one_to_one(spark, tmp_path):
    import datetime

    day = [datetime.datetime(2025, 1, i) for i in range(1, 5)]
    bags = {1: ["a", "a", "a", None], 2: ["a", None, None, "b"], 3: [], 4: ["b"], 5: ["a"]}
    records = [(f * 10 + i, f, i, n, None, "1") for f, names in bags.items() for i, n in enumerate(names)]
    write_tables(spark, tmp_path, records + records[:2], [(1, "p", day[0]), (2, "p", day[1]), (3, "p", day[2]), (4, "p", day[2]), (5, "q", day[0])])
    rows = {r["file_id"]: tuple(r)[2:] for r in d.redelivery_changes(spark, str(tmp_path)).collect()}
    assert rows == {2: (1, 2, 2, 2), 4: (2, 1, 0, 3)}
    history = {(r["name"], r["n_rows"], r["first_file_id"], r["valid_to"]) for r in d.people_history(spark, str(tmp_path)).collect() if r["path"] == "p"}
    assert history == {("a", 3, 1, day[1]), (None, 1, 1, day[1]), ("a", 1, 2, day[2]), (None, 2, 2, day[2]), ("b", 1, 2, None)}


def test_history_gives_back_every_delivery(spark, tables):
    records = spark.read.parquet(f"{tables}/person_records.parquet")
    known = d.deliveries(records, spark.read.parquet(f"{tables}/source_files.parquet")).collect()
    bags = defaultdict(Counter)
    for r in records.dropDuplicates(["record_id"]).collect():
        bags[r["file_id"]][r["name"], r["age"], r["salary"]] += 1
    order = defaultdict(list)
    for r in sorted(known, key=lambda r: r["delivery"]):
        order[r["path"]].append((r["file_id"], r["landed_at"]))
    rebuilt = defaultdict(Counter)
    for r in d.people_history(spark, tables).collect():
        inside = False
        for file_id, landed_at in order[r["path"]]:
            inside = inside or file_id == r["first_file_id"]
            if inside and landed_at == r["valid_to"] and file_id != r["first_file_id"]:
                break
            if inside:
                rebuilt[file_id][r["name"], r["age"], r["salary"]] += r["n_rows"]
    assert rebuilt == {r["file_id"]: bags[r["file_id"]] for r in known}
