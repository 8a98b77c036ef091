"""Tests for CRM job formatting, batching and export outputs."""

import math
from datetime import datetime
from decimal import Decimal

import pytest

from loadwright.errors import ConfigurationError
from loadwright.plans import crm, get_all_jobs
from loadwright.sources.datasets import read_dataset
from tests.support import NOON, assert_equals_sql, assert_rows, read_json


def format_upload_value(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    if isinstance(value, float) and math.isfinite(value):
        fixed_point = format(Decimal(repr(value + 0.0)), "f")
        return fixed_point if "." in fixed_point else f"{fixed_point}.0"
    return (
        value.strftime("%m/%d/%Y %I:%M:%S %p")
        if isinstance(value, datetime)
        else str(value)[:4000]
    )


def test_crm_upload_format(spark, sample, made):
    balances = [-0.0, 1e7, 2e23, -1.5e-7, 0.1 + 0.2, math.inf, -math.inf, math.nan]
    timestamps = [
        datetime(2024, 3, 10, hour, 5, 9, 999_999)
        for hour in (0, 2, 11, 12, 13, 23, 1, 1)
    ]
    made.add("crm_contacts", sample.rows("crm_contacts"))
    edge_cases = enumerate(zip(balances, timestamps))
    made.add(
        "crm_contacts",
        [
            {"contact_id": -n, "balance": b, "created_at": t, "note": "🚚" * 4001}
            for n, (b, t) in edge_cases
        ],
    )
    formatted_df = crm.crm_upload_format(spark, made.path)
    assert_rows(
        formatted_df,
        [
            [format_upload_value(row[name]) for name in formatted_df.columns]
            for row in made.rows("crm_contacts")
        ],
    )


def test_crm_batched_upload(spark, sample, out):
    contacts = sorted(
        sample.rows("crm_contacts"), key=lambda contact: contact["contact_id"]
    )
    expected = []
    for batch_no, start in enumerate(range(0, len(contacts), 70)):
        batch = contacts[start : start + 70]
        accepted = all(
            contact["email"] is not None or contact["phone"] is not None
            for contact in batch
        )
        id_range = batch[0]["contact_id"], batch[-1]["contact_id"]
        expected.append(
            (
                batch_no,
                *id_range,
                len(batch),
                accepted,
                0 if accepted else len(batch),
                not accepted,
            )
        )
    batches = crm.crm_batched_upload(
        spark, sample.path, str(out), batch_size=70
    ).collect()
    assert_rows([(*batch[:-1], bool(batch.error)) for batch in batches], expected)
    failed_count = sum(batch.rows_failed for batch in batches)
    totals = {
        "rows_processed": len(contacts),
        "rows_successful": len(contacts) - failed_count,
        "rows_failed": failed_count,
    }
    assert read_json(out / "report.json") == totals


def test_object_extract_is_written_as_csv(spark, small, out):
    extract_df = crm.crm_object_extract(spark, small.path, str(out))
    assert_rows(
        read_dataset(spark, f"{out}/extract", "csv", extract_df.schema), extract_df
    )
    assert read_json(out / "report.json") == {"extracted_rows": extract_df.count()}
    projected_df = crm.crm_object_extract(
        spark, small.path, fields=["email", "attributes_url"], where=None
    )
    assert (projected_df.columns, projected_df.count()) == (
        ["email"],
        len(small.rows("crm_contacts")),
    )


def test_filter_with_no_matches_exports_zero_rows(spark, small, out):
    filters = {
        "nobody": {"conditions": [{"field": "contact_id", "value": -1}]},
        "everybody": {},
    }
    crm.crm_filtered_export(spark, small.path, str(out), filters=filters)
    counts = {"nobody": 0, "everybody": len(small.rows("crm_contacts"))}
    assert read_json(out / "report.json") == {"exported_rows": counts}
    assert {
        name: spark.read.parquet(f"{out}/exports/filter_name={name}").count()
        for name in filters
    } == counts


def test_typed_export_casts_column_only_if_all_values_parse(spark, made, out):
    columns = {
        "age": ["+7", "-007", ""],
        "balance": ["1", "1234567890123456789", "-2.5E3"],
        "signup_date": ["2024-02-29", "2024-03-10 02:30:00", None],
        "lead_score": ["1", "2", "3\n"],
        "phone": ["2023-02-29", "2024-01-01 24:00:00", "2024-01-01"],
    }
    rows = [
        dict(zip(columns, values), load_seq=n, received_at=NOON)
        for n, values in enumerate(zip(*columns.values()))
    ]
    made.add("contact_loads", rows)
    assert_equals_sql(
        crm.crm_typed_export(spark, made.path, str(out)),
        made,
        get_all_jobs(crm.crm_typed_export),
    )
    assert_rows(
        spark.read.parquet(f"{out}/export").select(
            "age", "balance", "signup_date", "lead_score"
        ),
        [
            (7, 1.0, datetime(2024, 2, 29), "1"),
            (-7, 1234567890123456789.0, datetime(2024, 3, 10, 2, 30), "2"),
            (None, -2500.0, None, "3\n"),
        ],
    )
    crm.crm_typed_export(spark, made.path, str(out), force_text=True)
    assert dict(spark.read.parquet(f"{out}/export").dtypes)["age"] == "string"


def test_change_results_are_counted_and_failures_persisted(spark, small, out):
    results = crm.crm_change_results(spark, small.path, str(out)).collect()
    failed_rows = [(row.load_seq, row.result) for row in results if not row.success]
    assert read_json(out / "report.json") == {
        "successes": len(results) - len(failed_rows),
        "errors": len(failed_rows),
    }
    assert_rows(
        spark.read.parquet(f"{out}/results/success=false").select("load_seq", "result"),
        failed_rows,
    )


def test_upsert_by_external_id_quarantines_ambiguous_and_missing_keys(spark, made, out):
    made.add(
        "crm_contacts",
        [
            {"contact_id": n, "customer_id": c, "email": "old"}
            for n, c in enumerate([1, 2, 2, None])
        ],
    )
    loads = [
        {"load_seq": n, "customer_id": c, "received_at": NOON}
        for n, c in enumerate([1, 2, 3, None])
    ]
    made.add("contact_loads", loads)
    job = crm.crm_upsert_by_external_id
    assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))
    quarantined_df = spark.read.parquet(f"{out}/set_aside").select("load_seq", "reason")
    assert_rows(quarantined_df, [(1, "ambiguous"), (3, "missing_key")])
    with pytest.raises(ConfigurationError):
        job(spark, made.path, external_id=None)
