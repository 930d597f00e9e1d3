"""Profiles kept between runs take in only what is new and equal a profile of everything."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shardprofile.plans.incremental import advance_running_profile, running_profile
from shardprofile.plans.people import NUMERICS, STRINGS, people_figures
from shardprofile.streaming.profiles import folder_stream, read_profile_table, run_to_end, update_profile_table

SCHEMA = "file_id long, line_no long, name string, age string, salary string"
# Made-up people; files 1 and 2 share names, and null is a name of its own.
ROWS = [
    (1, 2, "Ada", "30", "10.5"), (1, 3, None, "x", "1e3"), (2, 2, "Ada", "41", "0.1"), (2, 3, "Bo", None, "-7"),
    (3, 2, None, "5", "2"), (3, 3, "Cy", "6", "6e28"), (4, 2, "Bo", "7", "6e28"), (None, 2, "Di", "8", "3"),
]


def figures(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_new_batch_is_added_to_the_kept_running_profile(spark):
    state = tempfile.mkdtemp(prefix="run-")
    records = spark.createDataFrame(ROWS, SCHEMA)
    files = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 5)], "file_id long, batch_id long")
    assert running_profile(spark, state) is None
    # Rows of batches already taken would change the figures if they were counted again.
    changed = records.withColumn("age", F.lit("1000000"))
    for upto, given in ((1, records), (5, records.where("file_id > 2")), (5, records.where("file_id < 0"))):
        advance_running_profile(spark, given, files.where(F.col("batch_id") <= upto), state)
    advance_running_profile(spark, changed, files, state)
    joined = records.join(files, "file_id")
    expected = [
        (b, *tuple(r)) for b in (1, 2, 5) for r in people_figures(joined.where(F.col("batch_id") <= b)).collect()
    ]
    assert figures(running_profile(spark, state)) == sorted(expected, key=repr)


def test_the_per_file_table_is_current_after_every_micro_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    seen = []
    for part in (ROWS[::2], ROWS[1::2], ROWS[:1]):
        seen += part
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = folder_stream(spark, f"{folder}/in", SCHEMA)
        run_to_end(update_profile_table(stream, f"{folder}/table", f"{folder}/checkpoint", "file_id", STRINGS, NUMERICS))
        got = read_profile_table(spark, f"{folder}/table", "file_id", STRINGS, NUMERICS)
        assert figures(got) == figures(people_figures(spark.createDataFrame(seen, SCHEMA), "file_id"))
    # A checkpoint that is lost brings all input again under the old numbers.
    run_to_end(update_profile_table(stream, f"{folder}/table", f"{folder}/new", "file_id", STRINGS, NUMERICS))
    assert figures(read_profile_table(spark, f"{folder}/table", "file_id", STRINGS, NUMERICS)) == figures(got)
