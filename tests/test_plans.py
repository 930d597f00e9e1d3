"""Plan shape of every job that builds its result lazily.

No plan may pair rows (cartesian products or nested-loop joins) or run
Python code per row: everything stays in Spark's own operators.
"""

from __future__ import annotations

import inspect
import re

import pytest
from shardprofile.plans import approx, csv_jobs, data_dictionary, datasets, deliveries, landing, people

# Jobs that write tables or run streams execute when called; their plans are
# covered by the operators they share with the jobs below.
EAGER = {
    "invalid_numeric_fields", "csv_irregular_lines", "numeric_cell_rejects", "profile_upsert_by_path",
    "csv_scan_first_header_names", "dataset_column_profiles_by_batch", "dataset_dictionary",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "MapInPandas", "InPandas", "PythonUDF")


def lazy_jobs():
    for module in (people, csv_jobs, datasets, landing, approx, deliveries, data_dictionary):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "folder"] and name not in EAGER:
                yield name, fn


JOBS = sorted(lazy_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_pairs_no_rows_and_runs_no_python(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def kind(node) -> str:
    return node.getClass().getSimpleName()


def reaches_rows_unaggregated(node, row_column: str) -> bool:
    """Whether a path from ``node`` reaches a scan with ``row_column`` without an Aggregate."""
    name = kind(node)
    if name == "Aggregate":
        return False
    if name == "LogicalRelation":
        output = node.output()
        return any(output.apply(i).name() == row_column for i in range(output.size()))
    return any(reaches_rows_unaggregated(c, row_column) for c in children(node))


def joins(node):
    found = [node] if kind(node) == "Join" else []
    for c in children(node):
        found += joins(c)
    return found


PRE_AGGREGATED = [
    people.people_profile_by_batch, people.daily_landing_profile, people.folder_profiles,
    csv_jobs.people_dataset_profile, approx.approx_unique_names_by_batch,
]


@pytest.mark.parametrize("job", PRE_AGGREGATED, ids=[j.__name__ for j in PRE_AGGREGATED])
def test_person_rows_are_aggregated_before_any_join(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan()
    found = joins(plan)
    assert found, "expected the manifest to be joined"
    for join in found:
        for side in children(join):
            assert not reaches_rows_unaggregated(side, "record_id"), f"{job.__name__} joins raw person rows"


ONE_SCAN = [
    (datasets.dataset_column_profiles, "field_cells"), (datasets.dataset_column_summaries, "field_cells"),
    (datasets.dataset_reports, "field_cells"), (datasets.merge_file_column_profiles, "field_cells"),
    (people.people_profile_text, "person_records"), (people.file_summaries, "person_records"),
]


@pytest.mark.parametrize("job,table", ONE_SCAN, ids=[j.__name__ for j, _ in ONE_SCAN])
def test_rows_are_scanned_once(spark, sf0001, job, table):
    result = job(spark, sf0001)
    result.collect()  # adaptive execution settles which scans are shared
    final = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert len(scans) == 1


def aggregates(df):
    """(keys, functions) of every aggregation in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Aggregate\(keys=\[(.*?)\], functions=\[(.*)\]", plan)


@pytest.mark.parametrize("job", [people.people_profile_by_batch, people.daily_landing_profile])
def test_merged_profiles_hold_no_numbers_beside_distinct_values(spark, sf0001, job):
    found = aggregates(job(spark, sf0001))
    assert found and not any("value#" in keys and "age__n" in functions for keys, functions in found)


def test_the_text_of_a_profile_is_gathered_once(spark, sf0001):
    found = aggregates(people.people_profile_text(spark, sf0001))
    assert found and not any("merge_collect_list(piece" in functions for _, functions in found)
