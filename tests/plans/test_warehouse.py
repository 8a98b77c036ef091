"""Test that warehouse exports can be rerun and preserve edge-case text values."""

import math
from datetime import datetime

from loadwright.plans import get_all_jobs, warehouse
from loadwright.sources.catalog import get_or_create_database
from tests.support import EDGE_CASE_TEXTS, assert_equals_sql, data_files


def test_delimited_extract_archives_earlier_deliveries(spark, made, out):
    texts = enumerate(EDGE_CASE_TEXTS)
    made.add(
        "policy_history",
        [
            {"policy_id": i, "company_name": text, "policy_status": "ACTIVE"}
            for i, text in texts
        ],
    )
    made.add("policy_endorsements", [{"endorsement_id": 1, "policy_id": 1}])
    job = warehouse.query_to_delimited_extract
    for _ in range(3):
        assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))
    assert spark.table(
        f"{get_or_create_database(spark, str(out))}.active_policies"
    ).count() == len(EDGE_CASE_TEXTS)
    archived_dirs = sorted(
        path.name for path in (out / "landing" / "archive").iterdir()
    )
    assert archived_dirs == ["run_dt=20240701-0000", "run_dt=20240701-0000.1"]


def test_multi_format_export_preserves_values(spark, made, out):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    balances = [math.nan, math.inf, -math.inf, 5e-324, None]
    rows = [
        {
            "contact_id": i,
            "last_name": text,
            "note": text,
            "balance": balances[i % 5],
            "created_at": text and timestamp or None,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    made.add("crm_contacts", rows)
    job = warehouse.multi_format_export
    for _ in range(2):
        assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))
    assert [file.suffix for file in data_files(out)] == [".bz2", ".bz2", ".parquet"]


def test_sql_script_is_idempotent_with_custom_staging_table(spark, small, out):
    job = warehouse.sql_script_run
    for _ in range(2):
        summary_df = job(
            spark, small.path, str(out), variables={"staging_table": "recent_orders"}
        )
        assert_equals_sql(summary_df, small, get_all_jobs(job))
    assert spark.catalog.tableExists(
        f"{get_or_create_database(spark, str(out))}.recent_orders"
    )
