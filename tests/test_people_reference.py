"""Person-record jobs against their reference SQL at sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from shardprofile.plans import people
from tests.conftest import assert_same, duck

CASES = [
    (people.people_profile, people.PEOPLE_PROFILE_SQL),
    (people.people_profile_exact, people.PEOPLE_PROFILE_EXACT_SQL),
    (people.dedup_people_profile, people.DEDUP_PEOPLE_PROFILE_SQL),
    (people.people_profile_by_file, people.PEOPLE_PROFILE_BY_FILE_SQL),
    (people.merge_file_profiles, people.MERGE_FILE_PROFILES_SQL),
    (people.people_profile_by_batch, people.PEOPLE_PROFILE_BY_BATCH_SQL),
    (people.daily_landing_profile, people.DAILY_LANDING_PROFILE_SQL),
    (people.folder_profiles, people.FOLDER_PROFILES_SQL),
    (people.people_record_count, people.PEOPLE_RECORD_COUNT_SQL),
    (people.name_unique_count, people.NAME_UNIQUE_COUNT_SQL),
    (people.numeric_parse, people.NUMERIC_PARSE_SQL),
    (people.people_profile_text, people.PEOPLE_PROFILE_TEXT_SQL),
    (people.people_profile_report, people.PEOPLE_PROFILE_REPORT_SQL),
    (people.file_summaries, people.FILE_SUMMARIES_SQL),
    (people.people_concat_by_file, people.PEOPLE_CONCAT_BY_FILE_SQL),
    (people.distinct_names_by_file, people.DISTINCT_NAMES_BY_FILE_SQL),
    (people.invalid_numeric_fields, people.INVALID_NUMERIC_FIELDS_SQL),
    (people.people_text_column_profiles, people.PEOPLE_TEXT_COLUMN_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)
