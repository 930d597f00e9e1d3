"""Column relations against their reference SQL and small cases worked out by hand."""

from __future__ import annotations

import pytest

from shardprofile.plans import column_relations as c
from tests.conftest import assert_same, duck

CASES = [(c.column_dependencies, c.COLUMN_DEPENDENCIES_SQL), (c.joinable_columns, c.JOINABLE_COLUMNS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.fixture
def small(spark, tmp_path):
    """Two datasets: codes that name a colour, with one exception, and orders by code."""
    tables = {
        "datasets": ("dataset_id long, string_columns array<string>, numeric_columns array<string>", [(1, ["Code", "colour"], []), (2, ["code"], ["n"]), (3, ["a", "b"], [])]),
        "source_files": ("file_id long, dataset_id long", [(10, 1), (20, 2)]),
        "field_cells": ("file_id long, line_no long, column_name string, raw_value string", [
            *[(10, i, "code", v) for i, v in enumerate(["r", "r", "r", "g", None, "b"])],
            *[(10, i, "colour", v) for i, v in enumerate(["red", "red", "rot", "green", "blue", "red"])],
            (10, 0, "code", "r"), (20, 1, "CODE", "r"), (20, 2, "CODE", "r"), (20, 3, "CODE", " "), (20, 1, "n", "5"),
        ]),
        "person_records": ("file_id long", []),
        "csv_lines": ("file_id long", []),
    }
    for name, (schema, data) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_dependencies_count_rows_that_break_the_rule(spark, small):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in c.column_dependencies(spark, small).collect()}
    assert got == {
        (1, "code", "colour"): (5, 3, 1), (1, "colour", "code"): (5, 3, 1),
        (2, "code", "n"): (1, 1, 0), (2, "n", "code"): (1, 1, 0), (3, "a", "b"): (0, 0, 0), (3, "b", "a"): (0, 0, 0),
    }


def test_joinable_columns_tell_the_size_of_the_join(spark, small):
    got = sorted(tuple(r) for r in c.joinable_columns(spark, small).collect())
    assert got == [(1, "code", 2, "code", 1, 1 / 3, 6), (2, "code", 1, "code", 1, 1.0, 6)]
