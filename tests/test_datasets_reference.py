"""Long-form dataset jobs against their reference SQL at sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from shardprofile.plans import datasets as d
from shardprofile.plans import landing
from tests.conftest import assert_same, duck

CASES = [
    (d.dataset_column_profiles, d.DATASET_COLUMN_PROFILES_SQL),
    (d.merge_file_column_profiles, d.MERGE_FILE_COLUMN_PROFILES_SQL),
    (d.file_column_profiles, d.FILE_COLUMN_PROFILES_SQL),
    (d.dataset_column_profiles_by_batch, d.DATASET_COLUMN_PROFILES_BY_BATCH_SQL),
    (landing.header_variants, landing.HEADER_VARIANTS_SQL),
    (d.dataset_column_summaries, d.DATASET_COLUMN_SUMMARIES_SQL),
    (d.dataset_reports, d.DATASET_REPORTS_SQL),
    (d.unlisted_columns, d.UNLISTED_COLUMNS_SQL),
    (d.column_coverage, d.COLUMN_COVERAGE_SQL),
    (d.numeric_cell_rejects, d.NUMERIC_CELL_REJECTS_SQL),
    (d.dataset_row_counts, d.DATASET_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)
