"""Test that every job handles empty input tables."""

import pytest

from loadwright.plans import all_jobs
from tests.support import Tables

# Jobs that report on a fixed set of columns, checks or watched patterns still return rows; all others return none.
EXPECTED_ROW_COUNTS = {
    "batch_archive_report": 5,
    "bi_extract_schema": 37,
    "crm_typed_export": 9,
    "file_pattern_watch": 4,
    "load_condition_checks": 5,
    "policy_business_metrics": 1,
    "policy_load_notices": 2,
    "policy_run_metadata": 1,
    "policy_validation_gate": 7,
    "profile_approx_distinct": 18,
    "profile_approx_quartiles": 4,
    "profile_columns": 19,
    "profile_datetime": 4,
    "profile_numeric": 6,
    "profile_text": 12,
    "protection_coverage_report": 6,
    "referential_orphans": 6,
    "required_column_check": 9,
    "table_readiness": 5,
    "text_extract_quality_report": 8,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory, small):
    tables = Tables(tmp_path_factory.mktemp("empty"), schemas_from=small)
    for name in small.names():
        tables.add(name, [])
    return tables


@pytest.mark.parametrize("name", all_jobs())
def test_job_on_empty_tables(spark, empty, name):
    assert len(
        all_jobs()[name](spark, empty.path).collect()
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
