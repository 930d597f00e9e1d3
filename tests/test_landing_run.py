"""The landing run and the drift of columns against reference SQL, and repeated runs."""

from __future__ import annotations

from shardprofile.plans import drift, landing_run
from shardprofile.sources.storage import latest_version, read_current
from tests.conftest import assert_same, duck, rows_of


def test_profiles_match_reference_sql(spark, tables):
    assert_same(landing_run.csv_landing_run(spark, tables), duck(tables), landing_run.CSV_LANDING_RUN_SQL)


def test_drift_matches_reference_sql(spark, tables):
    assert_same(drift.dataset_drift_by_batch(spark, tables), duck(tables), drift.DATASET_DRIFT_BY_BATCH_SQL)


def test_a_second_run_leaves_the_same_tables(spark, sf0001, tmp_path):
    out = f"{tmp_path}/landing"
    runs = []
    for _ in range(2):
        landing_run.csv_landing_run(spark, sf0001, out)
        runs.append({name: rows_of(read_current(spark, out, name)) for name in landing_run.TABLES})
    assert runs[0] == runs[1] and latest_version(spark, out) == 1
    profiles = read_current(spark, out, "profiles").selectExpr(
        "sum(n_files_refused)", "sum(n_lines_quarantined)", "sum(n_rows_loaded)", "sum(n_fields_rejected)", "bool_and(n_lines = n_lines_quarantined + n_rows_loaded)"
    ).first()
    sizes = [len(runs[0][name]) for name in ("refused_files", "quarantined_lines", "people", "rejected_fields")]
    assert list(profiles) == [*sizes, True] and all(sizes[1:])
