"""Test the policy load jobs and text record validation."""

import gzip
import json
import re
import zlib
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from loadwright.errors import CheckFailed
from loadwright.operators.audit import compute_task_durations
from loadwright.operators.text_records import AmountRange, TextQualityLimits
from loadwright.plans import get_all_jobs, policies
from loadwright.plans.policies import text_load
from loadwright.plans.policies.notices import RECIPIENTS, read_outbox
from loadwright.sources.audit_log import read_audit_log
from tests.support import (
    NOON,
    as_text,
    assert_equals_sql,
    assert_rows,
    data_files,
    read_json,
    make_object_row,
)

SEPARATOR_LINE = "=" * 37
REQUIRED_FIELDS = ("Policy Number", "Company", "Policy Type")

# Synthetic extracts, including intentionally malformed files.
VALID_RECORD = f"{SEPARATOR_LINE}\nPOLICY RECORD\n{SEPARATOR_LINE}\nPolicy Number: A\nCompany: B\nPolicy Type: C\n"
EDGE_CASE_FILES = {
    "sound.txt.gz": gzip.compress(VALID_RECORD.encode()) * 2,
    "cut.txt.gz": gzip.compress(VALID_RECORD.encode())[:-5],
    "plain.txt.gz": VALID_RECORD,
    "unfetched.txt": None,
    "labels.txt": (
        f"Policy Number:\nPolicy Number: X\n Company: B\npolicy type: C\n{SEPARATOR_LINE}\nPolicy Number:  A \nCompany:\t"
    ),
    "rules.txt": f"{SEPARATOR_LINE}=\nPolicy Number: A\r\n{SEPARATOR_LINE}\r\nCompany: B\n{SEPARATOR_LINE}\n \n POLICY RECORD \n{SEPARATOR_LINE}",
    "dates.txt": f"\n{SEPARATOR_LINE}\n".join(
        f"Start Date: {start}\nEnd Date: {end}"
        for start, end in [
            ("2024-02-30", "2024-03-01"),
            ("2024-01-01", "2024-01-01"),
            ("", "2024-1-1"),
            ("0000-01-01", ""),
        ]
    ),
}


@pytest.fixture
def extracts(made, sample):
    made.add("stored_objects", sample.objects("stage"))
    made.add(
        "stored_objects",
        [make_object_row("stage", key, body) for key, body in EDGE_CASE_FILES.items()],
    )
    return made


def staged_texts(tables):
    for file in tables.objects("stage"):
        if file["object_key"].endswith(".txt"):
            yield file, as_text(file["body"])
        elif file["object_key"].endswith(".txt.gz"):
            try:
                yield file, as_text(gzip.decompress(file["body"] or b""))
            except (OSError, EOFError, zlib.error):
                yield file, ""


def real_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def extract_field(lines, label):
    return (
        next(
            (
                line[len(label) + 1 :].strip(" ")
                for line in lines
                if line.startswith(f"{label}:")
            ),
            "",
        )
        or None
    )


def reference_validation(tables):
    for file, text in staged_texts(tables):
        blocks = [[]]
        for line in text.split("\n"):
            blocks.append([]) if line == SEPARATOR_LINE else blocks[-1].append(line)
        records = [
            lines
            for lines in blocks
            if "\n".join(lines).strip(" \n") not in ("", "POLICY RECORD")
        ]
        for record_no, lines in enumerate(records, 1):
            raw_dates = [
                extract_field(lines, "Start Date"),
                extract_field(lines, "End Date"),
            ]
            start, end = map(real_date, raw_dates)
            missing = [
                label for label in REQUIRED_FIELDS if not extract_field(lines, label)
            ]
            date_checks = all(real_date(text) for text in raw_dates if text), not (
                start and end and end <= start
            )
            yield file["object_key"], record_no, extract_field(
                lines, "Policy Number"
            ), missing, start, end, *date_checks


def test_text_record_checks(spark, extracts):
    assert_rows(
        policies.text_record_checks(spark, extracts.path),
        reference_validation(extracts),
    )


def test_text_duplicate_policies(spark, extracts):
    keys_by_policy = defaultdict(list)
    for key, _, policy_number, *_ in reference_validation(extracts):
        keys_by_policy[policy_number].append(key)
    expected = [
        (n, len(keys), len(set(keys)), min(keys))
        for n, keys in keys_by_policy.items()
        if n and len(keys) > 1
    ]
    assert_rows(policies.text_duplicate_policies(spark, extracts.path), expected)


def test_text_extract_quality_report(spark, extracts, out):
    files = list(staged_texts(extracts))
    records = list(reference_validation(extracts))
    policy_numbers = [record[2] for record in records if record[2]]
    patterns = ["POLICY RECORD", *(f"{label}:" for label in REQUIRED_FIELDS)]
    metrics = {
        "files": len(files),
        "bytes": sum(file["size_bytes"] for file, _ in files),
        "records": len(records),
        "patterns": sum(
            not all(pattern in text for pattern in patterns) for _, text in files
        ),
        "completeness": sum(bool(record[3]) for record in records),
        "duplicates": len(policy_numbers) - len(set(policy_numbers)),
        "date_format": sum(not record[6] for record in records),
        "date_order": sum(not record[7] for record in records),
    }
    passed = {name: count == 0 for name, count in metrics.items()}
    passed |= {
        "files": True,
        "bytes": metrics["bytes"] >= 104_858,
        "records": len(records) >= 100,
    }
    passed["completeness"] = metrics["completeness"] * 10 <= len(records)
    score = sum(passed.values()) * 12.5

    report = policies.text_extract_quality_report(spark, extracts.path, str(out))
    assert_rows(
        report, [(name, count, passed[name], score) for name, count in metrics.items()]
    )
    assert read_json(out / "quality_metrics.json") == metrics
    assert read_json(out / "quality_report.json") == {"score": score, "passed": passed}
    with pytest.raises(CheckFailed):
        policies.text_extract_quality_report(spark, extracts.path, stop_on_failure=True)


def test_policy_run_metadata(spark, sample, out):
    _, expected = sample.query(
        """SELECT DATE '2024-01-01', count(*), (count(*) + 999) // 1000, max(created_date),
                  epoch(TIMESTAMP '2024-07-01' - max(created_date)) / 3600, count(*) - count(DISTINCT policy_number),
                  100 - (count(policy_type_id) + count(coverage_territory) + count(broker_id)) / (0.03 * count(*)),
                  sum(gross_written_premium)
           FROM policy_history
           WHERE created_date >= '2024-01-01' AND policy_status IN ('ACTIVE', 'PENDING_RENEWAL', 'EXPIRED')"""
    )
    (row,) = policies.policy_run_metadata(spark, sample.path, str(out)).collect()
    assert_rows([row[:-1]], expected)
    metadata = json.loads(row.metadata_json)
    assert metadata == read_json(out / "metadata.json")
    assert list(metadata) == [
        "workflow",
        "source",
        "processing",
        "output",
        "quality",
        "lineage",
        "business_metrics",
    ]
    assert all(
        set(field) == {"name", "type", "description"}
        for field in read_json(out / "schema.json")["fields"]
    )


def test_extract_is_sorted_across_files(spark, small, out):
    policies.policy_extract(spark, small.path, str(out))
    file_dfs = [spark.read.parquet(str(file)) for file in data_files(out / "extract")]
    sort_keys = [
        tuple(row)
        for df in file_dfs
        for row in df.select("created_date", "policy_number").collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def policy(number, **columns):
    return {
        "policy_id": number,
        "policy_number": f"P-{number}",
        "company_name": "Firm",
        "policy_type_id": 1,
        "policy_status": "ACTIVE",
        "gross_written_premium": Decimal("1234.50"),
        "created_date": NOON,
        **columns,
    }


@pytest.fixture
def book(made):
    """Create 100 valid policies plus edge cases, including one whose creation time falls in a DST gap."""
    edge_cases = [
        policy(
            100,
            policy_number="A\nB",
            company_name=f"x\n{SEPARATOR_LINE}\nPolicy Number: forged",
        ),
        policy(
            101,
            policy_number="A B",
            gross_written_premium=Decimal("-9999999999999999.99"),
        ),
        policy(
            102, policy_number="A\\nB", gross_written_premium=None, company_name=" \r\n"
        ),
        policy(
            103,
            policy_number=" A B",
            policy_type_id=99,
            created_date=datetime(2024, 3, 10, 2, 30, 0, 999_999),
        ),
        policy(104, policy_number="", gross_written_premium=Decimal("-0.07")),
        policy(105, policy_status="active"),
    ]
    made.add("policy_history", [*map(policy, range(100)), *edge_cases])
    made.add(
        "policy_lookups",
        [{"lookup_id": 1, "lookup_table": "policy_types", "lookup_name": "Marine"}],
    )
    ids = [2**40, 5, -3, 70_000, 6]
    made.add(
        "policy_endorsements",
        [
            {"endorsement_id": n, "policy_id": 1, "endorsement_description": f"e{n}"}
            for n in ids
        ],
    )
    made.add(
        "policy_endorsements",
        [{"endorsement_id": 7, "policy_id": 2, "endorsement_description": ""}],
    )
    return made


@pytest.mark.parametrize(
    "job", [policies.policy_extract, policies.policy_business_metrics]
)
def test_edge_case_policies_match_reference_sql(spark, book, job):
    assert_equals_sql(job(spark, book.path), book, get_all_jobs(job))


def test_records_are_partitioned_by_date(spark, book, out):
    records = policies.policy_record_text(spark, book.path, str(out))
    assert_equals_sql(records, book, get_all_jobs(policies.policy_record_text))
    (part_file,) = data_files(out / "records" / "2024" / "03" / "10")
    assert (
        gzip.decompress(part_file.read_bytes()).decode()
        == records.where("policy_id = 103").first().record + "\n"
    )


def test_text_load_writes_all_outputs_and_is_idempotent(spark, book, out):
    for _ in range(2):
        summary = policies.policy_history_text_load(spark, book.path, str(out))
        assert_equals_sql(
            summary, book, get_all_jobs(policies.policy_history_text_load)
        )
    text_dir = out / "text" / "2024-01-01"
    parent_dirs = sorted(
        str(file.parent.relative_to(text_dir)) for file in data_files(text_dir)
    )
    assert parent_dirs == [".", ".", "2024/03/10", "2024/06/30"]
    assert read_json(text_dir / "metadata.json")["processing"]["total_records"] == 105
    assert (
        read_json(out / "quality" / "2024-01-01" / "quality_metrics.json")[
            "completeness"
        ]
        == 3
    )
    verification = read_json(out / "archive" / "2024-01-01" / "verification.json")
    assert (verification["files"], verification["complete"]) == (4, True)
    tasks = compute_task_durations(read_audit_log(spark, f"{out}/audit")).collect()
    assert len(tasks) == 10 and {task.outcome for task in tasks} == {"success"}


def test_text_load_resumes_without_reextracting(spark, book, out, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(text_load, "archive_files", raise_interrupted)
        policies.policy_history_text_load(spark, book.path, str(out))
    original_files = data_files(out / "text")
    assert (
        read_audit_log(spark, f"{out}/audit")
        .where("event_type = 'TASK_FAILURE'")
        .first()
        .task_id
        == "archive"
    )

    _, expected = book.query(get_all_jobs(policies.policy_history_text_load))
    book.add("policy_history", map(policy, range(500, 600)))
    assert_rows(policies.policy_history_text_load(spark, book.path, str(out)), expected)
    assert data_files(out / "text") == original_files
    assert (
        read_json(out / "archive" / "2024-01-01" / "entries" / "metadata.json")[
            "processing"
        ]["total_records"]
        == 105
    )
    notices = read_outbox(spark, f"{out}/outbox").select(
        "recipient", "status", "records"
    )
    assert_rows(notices, [("ops", "failed", 105), ("ops", "success", 105)])


def test_text_load_skips_extract_and_notifies_when_source_is_stale(spark, book, out):
    assert policies.policy_history_text_load(
        spark, book.path, str(out), as_of=datetime(2024, 8, 1)
    ).isEmpty()
    assert not (out / "text").exists()
    notices = read_outbox(spark, f"{out}/outbox").select(
        "recipient", "status", "records"
    )
    assert_rows(notices, [("ops", "refused", None)])


def test_notices_are_routed_to_matching_recipients_without_duplicates(spark, book, out):
    book.add(
        "policy_history",
        [policy(200 + n, company_name="", policy_status="EXPIRED") for n in range(15)],
    )
    recipients = {
        **RECIPIENTS,
        "busy/desk": {"field": "records", "operator": "greater_than", "value": 119},
    }
    metrics = "failed", 120, 105, Decimal("-9999999999855563.56"), 85.0
    expected = [
        (date(2024, 7, 1), recipient, *metrics)
        for recipient in ("ops", "quality", "busy/desk")
    ]
    expected.append((date(2024, 7, 3), "ops", "refused", None, None, None, None))
    for _ in range(2):
        notices = policies.policy_load_notices(
            spark, book.path, str(out), recipients=recipients
        ).collect()
        assert_rows([notice[:-2] for notice in notices], expected)
    for notice in notices:
        assert str(notice.as_of) in notice.subject and notice.status in notice.body
        assert f"Records: {notice.records or 'N/A'}" in notice.body


def test_validates_premium_format_and_range(spark, made):
    premiums = {
        "fine.txt": ["$1,000.00", "  $75000.00 ", f"${'0' * 50}2000.00", ""],
        "low.txt": ["$999.99", "$-5,000.00", f"$-{'9' * 400}.00"],
        "high.txt": ["$75,000.01", f"${'9' * 400}.00"],
        "odd.txt": [
            "2000.00",
            "$2,00.00",
            "$2000.0",
            "-$2000.00",
            "$2000,000.00",
            "$2000.00\r",
            "$٢٠٠٠.00",
        ],
        "empty.txt": [],
    }
    texts = {
        key: f"\n{SEPARATOR_LINE}\n".join(
            f"Gross Written Premium:{text}" for text in amounts
        )
        for key, amounts in premiums.items()
    }
    made.add(
        "stored_objects", [make_object_row("stage", *file) for file in texts.items()]
    )
    assert_rows(
        policies.text_premium_ranges(spark, made.path),
        [
            ("fine.txt", 4, 1, 0, 0, 0, True),
            ("low.txt", 3, 0, 0, 3, 0, False),
            ("high.txt", 2, 0, 0, 0, 2, False),
            ("odd.txt", 7, 0, 7, 0, 0, False),
            ("empty.txt", 0, 0, 0, 0, 0, True),
        ],
    )
    limits = TextQualityLimits(
        amounts=AmountRange("Gross Written Premium", 1000, 75_000)
    )
    report = (
        policies.text_extract_quality_report(spark, made.path, limits=limits)
        .drop("score")
        .collect()
    )
    assert len(report) == 9 and ("amounts", 12, False) in report


def test_text_load_skips_archive_when_quality_checks_fail(spark, book, out):
    book.add(
        "policy_history",
        [policy(number, company_name="") for number in range(200, 210)],
    )
    assert policies.policy_history_text_load(spark, book.path, str(out)).isEmpty()
    assert (out / "text").exists() and not (out / "archive").exists()
    with pytest.raises(CheckFailed, match="completeness"):
        policies.policy_history_text_load(
            spark, book.path, str(out), stop_on_failure=True
        )


def test_validation_gate_records_failures_and_raises_with_stop_on_failure(
    spark, book, out
):
    book.add(
        "stored_objects",
        [make_object_row("uploads", "daily_feeds/2024-06-30/policy_updates_1.csv")],
    )
    book.add("policy_history", [policy(300, updated_date=NOON)])
    gate = policies.policy_validation_gate
    assert_equals_sql(gate(spark, book.path), book, get_all_jobs(gate))
    with pytest.raises(CheckFailed, match="dependencies"):
        gate(spark, book.path, str(out), stop_on_failure=True)
    checks = read_json(out / "validation_summary.json")["checks"]
    failed_checks = {check["check_name"] for check in checks if not check["passed"]}
    assert failed_checks == {"broker_data", "dependencies", "overall"}
