"""CSV line jobs against their reference SQL at sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from shardprofile.plans import csv_jobs as c
from tests.conftest import assert_same, duck

CASES = [
    (c.csv_scan, c.CSV_SCAN_SQL),
    (c.csv_header_check, c.CSV_HEADER_CHECK_SQL),
    (c.csv_scan_checked_headers, c.CSV_SCAN_CHECKED_HEADERS_SQL),
    (c.csv_irregular_lines, c.CSV_IRREGULAR_LINES_SQL),
    (c.csv_file_row_counts, c.CSV_FILE_ROW_COUNTS_SQL),
    (c.csv_file_profiles, c.CSV_FILE_PROFILES_SQL),
    (c.csv_record_count, c.CSV_RECORD_COUNT_SQL),
    (c.csv_directory_profile, c.CSV_DIRECTORY_PROFILE_SQL),
    (c.csv_directory_profile_checked, c.CSV_DIRECTORY_PROFILE_CHECKED_SQL),
    (c.csv_directory_profile_by_header_names, c.CSV_DIRECTORY_PROFILE_BY_HEADER_NAMES_SQL),
    (c.csv_scan_by_header_names, c.CSV_SCAN_BY_HEADER_NAMES_SQL),
    (c.csv_directory_profile_typed, c.CSV_DIRECTORY_PROFILE_TYPED_SQL),
    (c.csv_directory_report, c.CSV_DIRECTORY_REPORT_SQL),
    (c.people_dataset_profile, c.PEOPLE_DATASET_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)
