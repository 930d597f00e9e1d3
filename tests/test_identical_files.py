"""Files are compared by content, nulls and their places included."""

from shardprofile.plans.landing import file_content_groups


def test_a_value_beside_a_null_is_not_the_same_value_before_it(spark):
    rows = [(10, 2, "Ada", "7", None), (11, 2, "Ada", None, "7"), (12, 2, "Ada", None, "7")]
    records = spark.createDataFrame(rows, "file_id long, line_no long, name string, age string, salary string")
    groups = sorted(tuple(r) for r in file_content_groups(records).collect())
    assert groups == [(11, 11, 2), (12, 11, 2)]
