"""Estimated distinct counts against exact counts at sf0.01.

Every estimate must be within 3% of the exact count, and exact for counts
up to 33; all other figures must equal the exact profile.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shardprofile.operators.distinct import exact_unique
from shardprofile.plans import approx, datasets, people
from shardprofile.sources.tables import person_records, source_files


def within_bounds(pairs):
    assert pairs, "no estimates to check"
    for key, estimate, exact in pairs:
        if exact <= 33:
            assert estimate == exact, (key, estimate, exact)
        assert abs(estimate - exact) <= 0.03 * exact, (key, estimate, exact)


def test_whole_table_estimate(spark, sf001):
    estimate = approx.approx_name_unique_count(spark, sf001).collect()[0][0]
    exact = people.name_unique_count(spark, sf001).collect()[0][0]
    within_bounds([("all", estimate, exact)])


def test_per_file_estimates(spark, sf001):
    exact = person_records(spark, sf001).groupBy("file_id").agg(exact_unique(F.col("name")).alias("exact"))
    got = approx.approx_unique_names_by_file(spark, sf001).join(exact, "file_id")
    within_bounds([(r.file_id, r.name_unique_estimate, r.exact) for r in got.collect()])
    assert got.count() == exact.count()


def test_per_batch_estimates(spark, sf001):
    rows = person_records(spark, sf001).join(source_files(spark, sf001).select("file_id", "batch_id"), "file_id")
    exact = rows.groupBy("batch_id").agg(exact_unique(F.col("name")).alias("exact"))
    got = approx.approx_unique_names_by_batch(spark, sf001).join(exact, "batch_id")
    within_bounds([(r.batch_id, r.name_unique_estimate, r.exact) for r in got.collect()])
    assert got.count() == exact.count()


def test_approx_profile_is_exact_apart_from_the_estimate(spark, sf001):
    got = approx.approx_people_profile(spark, sf001).collect()[0].asDict()
    want = people.people_profile(spark, sf001).collect()[0].asDict()
    within_bounds([("name", got.pop("name_unique_count"), want.pop("name_unique_count"))])
    assert got == want


def test_approx_file_profiles_are_exact_apart_from_the_estimate(spark, sf001):
    got, want = ({r["file_id"]: r.asDict() for r in job(spark, sf001).collect()} for job in (
        approx.approx_people_profile_by_file, people.people_profile_by_file
    ))
    within_bounds([(f, r.pop("name_unique_count"), want[f].pop("name_unique_count")) for f, r in got.items()])
    assert got == want


def test_dataset_column_estimates(spark, sf001):
    exact = datasets.dataset_column_profiles(spark, sf001).where("kind = 'string'").select(
        "dataset_id", "column_name", F.col("unique_count").alias("exact")
    )
    got = datasets.approx_dataset_column_unique(spark, sf001).join(exact, ["dataset_id", "column_name"])
    within_bounds([((r.dataset_id, r.column_name), r.unique_estimate, r.exact) for r in got.collect()])
    assert got.count() == exact.count()


def test_per_file_sketches_merge_to_the_whole_table_estimate(spark, sf001):
    from shardprofile.operators.distinct import merge_sketches, null_flag, sketch, sketch_estimate

    rows = person_records(spark, sf001)
    per_file = rows.groupBy("file_id").agg(sketch(F.col("name")).alias("sk"), null_flag(F.col("name")).alias("n"))
    merged = per_file.agg((sketch_estimate(merge_sketches(F.col("sk"))) + F.max("n")).alias("e")).collect()[0][0]
    direct = approx.approx_name_unique_count(spark, sf001).collect()[0][0]
    assert merged == direct
