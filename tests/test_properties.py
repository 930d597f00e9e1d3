"""Properties: merges equal direct profiles, results survive repartitioning,
estimates stay within bounds, streams and restarts equal one batch run.

Rows are generated here; names and numbers are made up.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shardprofile.operators.distinct import approx_unique, exact_unique
from shardprofile.operators.profile import profile
from shardprofile.plans import incremental, landing
from shardprofile.streaming.profiles import folder_stream, read_profile, run_to_end, write_partials

SCHEMA = "record_id long, file_id long, line_no long, name string, age string, salary string"
NAMES = ["Ada", "ada", "Ada ", None, "null", "Bo", "Zoë", "Zoë", "Unnamed Person"]
NUMBERS = ["1", "-2.5", "3e2", " 4 ", "n/a", None, "", "0.125", "1O", "99999.99", "7"]


def people_rows(seed: int, n: int):
    rng = random.Random(seed)
    return [
        (i, rng.randint(1, 6), i + 2, rng.choice(NAMES), rng.choice(NUMBERS), rng.choice(NUMBERS))
        for i in range(n)
    ]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profile_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(people_rows(5, 600), SCHEMA)
    results = {n: rows(profile(df.repartition(n), ["name"], ["age", "salary"])) for n in (1, 3, 8)}
    assert results[1] == results[3] == results[8]


@pytest.mark.parametrize("n", [0, 1, 2, 10, 33, 1000, 40000])
def test_estimate_within_three_percent_and_exact_when_small(spark, n):
    df = spark.range(n).select(F.concat(F.lit("name-"), F.col("id").cast("string")).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None,)], "v string"))
    got = df.agg(approx_unique(F.col("v")), exact_unique(F.col("v"))).collect()[0]
    estimate, exact = got[0], got[1]
    assert exact == n + 1
    if exact <= 33:
        assert estimate == exact
    assert abs(estimate - exact) <= 0.03 * exact


def test_stream_of_many_batches_equals_batch_profile(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    data = people_rows(11, 900)
    for i in range(4):
        part = spark.createDataFrame(data[i::4], SCHEMA)
        part.write.parquet(os.path.join(folder, "in", f"part={i}"))
    schema = spark.read.parquet(os.path.join(folder, "in")).drop("part").schema
    stream = folder_stream(spark, os.path.join(folder, "in", "*"), schema, files_per_batch=1)
    run_to_end(write_partials(stream, f"{folder}/state", f"{folder}/cp", ["file_id"], ["name"], ["age", "salary"]))
    from shardprofile.streaming.profiles import committed_epochs

    assert len(committed_epochs(spark, f"{folder}/state")) > 1
    streamed = read_profile(spark, f"{folder}/state", ["file_id"], ["name"], ["age", "salary"])
    batch = profile(spark.createDataFrame(data, SCHEMA), ["name"], ["age", "salary"], group_by="file_id")
    assert rows(streamed) == rows(batch)


def test_restart_after_any_batch_equals_uninterrupted_run(spark, tmp_path):
    """Stopped after each batch in turn; before the last start one more file lands in an old batch."""
    data = people_rows(5, 240)
    files = [(i, i % 4 + 1) for i in sorted({r[1] for r in data})]
    late = files[0]

    def land(folder, held):
        kept = [r for r in data if r[1] in {f for f, _ in held}]
        spark.createDataFrame(kept, SCHEMA).write.parquet(f"{folder}/person_records.parquet")
        spark.createDataFrame(held, "file_id long, batch_id long").write.parquet(f"{folder}/source_files.parquet")
        return folder

    before, after, state = land(f"{tmp_path}/before", files[1:]), land(f"{tmp_path}/after", files), f"{tmp_path}/state"
    counts = [incremental.restartable_profile(spark, before, state, 1, stop_after_steps=1).first()["name_total_count"] for _ in range(2)]
    incremental.restartable_profile(spark, before, state, 1)
    steps = spark.read.parquet(f"{state}/commits")
    n_batches = len({b for _, b in files[1:]})
    assert counts[0] < counts[1] and steps.count() == steps.select("last_batch").distinct().count() == n_batches
    resumed = incremental.restartable_profile(spark, after, state, 1)
    again = incremental.restartable_profile(spark, after, state, 1)
    running = incremental.incremental_people_profile(spark, after).orderBy(F.desc("batch_id")).drop("batch_id")
    assert rows(resumed) == rows(again) == [tuple(running.collect()[0])]
    last = spark.read.parquet(f"{state}/commits").where("pass = 1").collect()
    assert [r["last_batch"] for r in last] == [late[1]]


def test_only_small_batches_share_a_step():
    assert incremental.steps_of([(1, 5), (2, 50), (4, 3), (5, 4), (7, 1)], 10) == [(1, 2), (4, 7)]
    assert incremental.steps_of([(1, 5), (2, 50)], 1) == [(1, 1), (2, 2)]
    assert incremental.steps_of([], 1) == []


def test_upsert_by_path_does_not_depend_on_merge_order(spark):
    from datetime import datetime

    cols = "path string, line_no long, file_id long, landed_at timestamp, name string, age string, salary string"
    dcols = "path string, file_id long, landed_at timestamp"
    t1, t2, t3 = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)
    old = ([("a.csv", 2, 1, t1, "Ada", "1", "2"), ("a.csv", 3, 1, t1, "Bo", "3", "4"), ("b.csv", 2, 2, t1, "Cy", "5", "6"),
            ("c.csv", 2, 5, t1, "Ed", "1", "1")],
           [("a.csv", 1, t1), ("b.csv", 2, t1), ("c.csv", 5, t1)])
    new = ([("a.csv", 2, 3, t2, "Ada", "9", "9")], [("a.csv", 3, t2)])
    tie = ([("b.csv", 2, 4, t1, "Di", "7", "7")], [("b.csv", 4, t1)])
    empty = ([], [("c.csv", 6, t3)])
    orders = [[old, new, tie, empty], [empty, tie, new, old], [new, empty, tie, old]]
    results = []
    for order in orders:
        table = tempfile.mkdtemp(prefix="run-") + "/t"
        out = None
        for rows_, deliveries in order:
            out = incremental.upsert_into(
                spark, table, spark.createDataFrame(rows_, cols), spark.createDataFrame(deliveries, dcols)
            )
        results.append(sorted((r.path, r.line_no, r.file_id, r.name) for r in out.collect()))
    assert results[0] == results[1] == results[2] == [("a.csv", 2, 3, "Ada"), ("b.csv", 2, 4, "Di")]


def test_identical_files_are_grouped_by_content(spark):
    lines = [(1, "Ada", "1", "2"), (2, "Bo", None, "3")]
    data = []
    rid = 0
    for file_id, content in [(10, lines), (11, lines), (12, lines[:1]), (13, list(reversed(lines))), (14, lines + lines)]:
        for line_no, name, age, salary in content:
            rid += 1
            data.append((rid, file_id, line_no, name, age, salary))
    df = spark.createDataFrame(data, SCHEMA)
    got = sorted(tuple(r) for r in landing.file_content_groups(df).collect())
    assert got == [(10, 10, 4), (11, 10, 4), (13, 10, 4), (14, 10, 4)]


def test_profile_plan_is_one_scan_with_partial_aggregation(spark, sf001):
    from shardprofile.plans import people

    plan = people.people_profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "partial_count" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_estimate_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("",)], "v string")
    assert df.agg(approx_unique(F.col("v"))).collect()[0][0] == 3


def test_stream_scan_drops_repeated_captures_across_batches(spark):
    from shardprofile.sources import csv_text
    from shardprofile.streaming.profiles import append_rows

    folder = tempfile.mkdtemp(prefix="run-")
    cols = "file_id long, line_no long, line string"
    first = [(1, 1, "Name,age,salary"), (1, 2, "Ada,1,2"), (1, 3, '"Bo, Jr",3,4'), (2, 1, "Name,age,salary")]
    second = [(1, 2, "Ada,1,2"), (1, 4, ""), (1, 5, "Cy,5,6\r"), (2, 1, "Name,age,salary"), (2, 2, ",7,8")]
    spark.createDataFrame(first, cols).write.parquet(f"{folder}/in/part=0")
    spark.createDataFrame(second, cols).write.parquet(f"{folder}/in/part=1")
    schema = spark.createDataFrame(first, cols).schema
    stream = folder_stream(spark, f"{folder}/in/*", schema, files_per_batch=1)
    rows = csv_text.scan_lines(stream)
    run_to_end(append_rows(rows, f"{folder}/out", f"{folder}/cp"))
    got = sorted(tuple(r) for r in spark.read.schema(rows.schema).parquet(f"{folder}/out").collect())
    batch = csv_text.scan_lines(spark.createDataFrame(first + second, cols))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert got == [(1, 2, "Ada", "1", "2"), (1, 3, "Bo, Jr", "3", "4"), (1, 5, "Cy", "5", "6"), (2, 2, None, "7", "8")]


def test_load_twice_leaves_the_same_table_and_other_datasets(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-") + "/people"
    other = spark.createDataFrame([(7, 1, "Other", 1.0, 2.0)], "file_id long, line_no long, name string, age double, salary double")
    other.write.parquet(f"{table}/dataset_id=999")
    first = rows(incremental.load_people_table(spark, sf0001, table))
    second = rows(incremental.load_people_table(spark, sf0001, table))
    assert first == second
    kept = spark.read.parquet(table).where("dataset_id = 999").collect()
    assert [(r.file_id, r.name) for r in kept] == [(7, "Other")]


def test_table_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    from shardprofile.streaming.profiles import append_rows, table_stream

    folder = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{sf0001}/person_records.parquet").repartition(3).write.parquet(f"{folder}/person_records.parquet")
    for source in (sf0001, folder):
        out = tempfile.mkdtemp(prefix="run-")
        run_to_end(append_rows(table_stream(spark, source, "person_records"), f"{out}/rows", f"{out}/cp"))
        assert spark.read.parquet(f"{out}/rows").count() == spark.read.parquet(f"{sf0001}/person_records.parquet").count()


def test_strict_profile_passes_clean_rows_and_names_the_bad_column(spark):
    from shardprofile.plans import people

    clean = tempfile.mkdtemp(prefix="run-")
    rows_ = [(1, 1, 2, "Ada", "30", "1000.5"), (2, 1, 3, "Bo", " 40 ", "2e3"), (3, 2, 2, None, "50", "-7")]
    spark.createDataFrame(rows_, SCHEMA).write.parquet(f"{clean}/person_records.parquet")
    got = people.strict_people_profile(spark, clean).collect()[0]
    want = people.people_profile(spark, clean).collect()[0]
    assert got == want and got.age_count == got.salary_count == got.name_total_count == 3
    bad = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows_ + [(4, 2, 3, "Cy", "41", "n/a")], SCHEMA).write.parquet(f"{bad}/person_records.parquet")
    with pytest.raises(Exception, match="column salary"):
        people.strict_people_profile(spark, bad).collect()


def test_range_chunked_summaries_equal_a_plain_python_concatenation(spark):
    from shardprofile.operators.profile import profile_summaries

    rng = random.Random(21)
    data = [(rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 50), rng.choice(NAMES), rng.choice(NUMBERS)) for _ in range(700)]
    df = spark.createDataFrame(data, "g long, k long, name string, age string")
    results = [
        sorted(tuple(r) for r in profile_summaries(df, ["name"], ["age"], order_by=["k"], group_by="g", ranges=n).collect())
        for n in (1, 5, 13)
    ]
    assert results[0] == results[1] == results[2]
    for g, name_agg, _ in results[0]:
        ordered = sorted(
            ((k, v) for gg, k, v, _ in data if gg == g),
            key=lambda kv: (kv[0], kv[1] is not None, kv[1] or ""),
        )
        text = ", ".join("null" if v is None else v for _, v in ordered)
        assert name_agg.startswith(f"Concatenated: {text} | Unique Count: "), (g, name_agg[:200])


def test_landing_days_and_batches_ignore_the_session_time_zone(spark, sf001):
    from shardprofile.plans import people

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        days_utc = rows(people.daily_landing_profile(spark, sf001))
        late_utc = rows(landing.late_files(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows(people.daily_landing_profile(spark, sf001)) == days_utc
        assert rows(landing.late_files(spark, sf001)) == late_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_recovers_from_a_failed_batch_and_counts_a_retried_epoch_once(spark):
    from shardprofile.sources.storage import append_commit, new_folder
    from shardprofile.streaming.profiles import committed_epochs

    folder = tempfile.mkdtemp(prefix="run-")
    data = people_rows(13, 600)
    for i in range(3):
        spark.createDataFrame(data[i::3], SCHEMA).write.parquet(f"{folder}/in/part={i}")
    schema = spark.createDataFrame(data[:1], SCHEMA).schema
    failures = {"left": 1}

    def flaky(batch):
        if failures["left"] and len(committed_epochs(spark, f"{folder}/state")) == 1:
            failures["left"] -= 1
            raise RuntimeError("made-up failure of one micro-batch, for the test")
        return batch

    def start():
        stream = folder_stream(spark, f"{folder}/in/*", schema, files_per_batch=1)
        return write_partials(stream, f"{folder}/state", f"{folder}/cp", [], ["name"], ["age", "salary"], prepare=flaky)

    with pytest.raises(Exception):
        run_to_end(start())
    run_to_end(start())
    batch = profile(spark.createDataFrame(data, SCHEMA), ["name"], ["age", "salary"])
    assert rows(read_profile(spark, f"{folder}/state", [], ["name"], ["age", "salary"])) == rows(batch)
    first = committed_epochs(spark, f"{folder}/state")[0]
    copy = new_folder(f"{folder}/state/epochs")
    for part in ("states", "values"):
        spark.read.parquet(f"{first}/{part}").write.parquet(f"{copy}/{part}")
    epoch = spark.read.parquet(f"{folder}/state/commits").where(f"path = '{first}'").collect()[0]["epoch"]
    append_commit(spark, f"{folder}/state/commits", [(epoch, copy)], "epoch bigint, path string")
    assert rows(read_profile(spark, f"{folder}/state", [], ["name"], ["age", "salary"])) == rows(batch)


def test_a_streamed_table_is_taken_by_size_and_not_file_by_file(spark, sf0001):
    from shardprofile.streaming.profiles import committed_epochs, table_stream

    folder = tempfile.mkdtemp(prefix="run-")
    records = spark.read.parquet(f"{sf0001}/person_records.parquet")
    records.repartition(3).write.parquet(f"{folder}/person_records.parquet")
    for options, epochs in (({}, 1), ({"bytes_per_batch": 1}, 3)):
        state = tempfile.mkdtemp(prefix="run-")
        stream = table_stream(spark, folder, "person_records", **options)
        run_to_end(write_partials(stream, f"{state}/state", f"{state}/cp", [], ["name"], ["age", "salary"]))
        assert len(committed_epochs(spark, f"{state}/state")) == epochs
        assert rows(read_profile(spark, f"{state}/state", [], ["name"], ["age", "salary"])) == rows(
            profile(records, ["name"], ["age", "salary"])
        )


def test_a_restartable_profile_of_many_rows_takes_a_bounded_number_of_steps(spark, sf0001, monkeypatch):
    monkeypatch.setattr(incremental, "ROWS_PER_STEP", 1)
    monkeypatch.setattr(incremental, "STEPS_PER_PASS", 3)
    state = tempfile.mkdtemp(prefix="run-")
    got = incremental.restartable_profile(spark, sf0001, state)
    assert 1 < spark.read.parquet(f"{state}/commits").count() <= 4
    assert rows(got) == rows(incremental.restartable_profile(spark, sf0001, tempfile.mkdtemp(prefix="run-"), rows_per_step=10**9))
