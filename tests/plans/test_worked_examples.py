"""Small inputs whose results were worked out by hand. All rows are made up for the tests."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from loadwright.plans import advertising, audit, control, quality, topics
from tests.plans.test_audit import event
from tests.support import NOON, assert_rows, read_json


def test_run_rollup(spark, made):
    retry_events = [
        event("a", kind, 1, task_id="retried")
        for kind in ("TASK_FAILURE", "TASK_SUCCESS", "TASK_SUCCESS")
    ]
    job_events = [
        event("a", "JOB_START", 0),
        event("a", "JOB_SUCCESS", 9),
        event("a", "JOB_END", 1800.5),
    ]
    failed_run_events = [
        event("b", "TASK_FAILURE", 1, task_id="x"),
        event("b", "TASK_START", 1, task_id="y"),
    ]
    out_of_order_events = [
        event("b", "JOB_SUCCESS", 2),
        event("b", "JOB_END", 2),
        event("b", "JOB_START", 3),
    ]
    made.add(
        "audit_events",
        [*retry_events, *job_events, *failed_run_events, *out_of_order_events],
    )
    expected = [
        ("load", "a", 1, 1, 0, True, 1800.5, True),
        ("load", "b", 2, 0, 1, False, None, None),
    ]
    assert_rows(audit.audit_run_rollup(spark, made.path), expected)


def test_transfer_report(spark, made):
    def make_transfer(
        destination, size, transferred, event_type="TASK_SUCCESS", seconds=None
    ):
        details = f'{{"result": {{"destination": {destination}, "file_size": {size}, "bytes_transferred": {transferred}}}}}'
        return event(
            "run",
            event_type,
            0,
            task_id="send_files",
            details=details,
            duration_seconds=seconds,
        )

    successful = make_transfer('"a"', 3 * 2**20, 3 * 2**20, seconds=2.0)
    failed = [
        make_transfer('"b"', 5, 4),
        make_transfer('"b"', 5, '"5"'),
        make_transfer('"b"', 5, 5, "TASK_FAILURE"),
    ]
    made.add(
        "audit_events",
        [
            successful,
            successful,
            make_transfer('"a"', 0, 0),
            *failed,
            make_transfer("7", 1, 1),
            make_transfer("", 1, 1),
        ],
    )
    expected = [
        ("a", 2, 2, 0, True, 3 * 2**20, 1.5),
        ("b", 3, 0, 3, False, 0, 0.0),
        (None, 2, 1, 1, False, 1, 0.0),
    ]
    assert_rows(audit.transfer_report(spark, made.path), expected)


def test_error_triage(spark, made):
    messages = [
        "Error Code:\tE_1, Field: email is an INVALID Duplicate",
        "duplicate Error Code: E_1 Field:email",
        "",
    ]
    messages.append("error code: X, Field: ? Field: name Required")
    rows = [
        event("run", "TASK_FAILURE", seconds, error_message=text)
        for seconds, text in enumerate(messages)
    ]
    made.add(
        "audit_events",
        [*rows, rows[0], {**rows[0], "dag_id": "other"}, event("run", "JOB_END", 9)],
    )
    assert_rows(
        audit.crm_error_triage(spark, made.path),
        [
            ("DUPLICATE_VALUE", "E_1", "email", 3, 2, NOON + timedelta(seconds=1)),
            ("UNKNOWN", None, None, 1, 1, NOON + timedelta(seconds=2)),
            ("REQUIRED_FIELD", None, "name", 1, 1, NOON + timedelta(seconds=3)),
        ],
    )


def test_audience_list_sync(spark, made):
    snapshots = {
        1: ["A@x", "b@x", "b@x"],
        2: ["\u00a0a@X ", "c@x"],
        3: [None, " "],
        4: ["b@x"],
    }
    members = [
        (date(2024, 1, day), email)
        for day, emails in snapshots.items()
        for email in emails
    ]
    made.add(
        "audience_members",
        [
            {"list_name": "L", "snapshot_date": day, "email": email}
            for day, email in members
        ],
    )
    changes = [
        (1, b"a@x", "CREATE"),
        (1, b"b@x", "CREATE"),
        (2, b"b@x", "REMOVE"),
        (2, b"c@x", "ADD"),
    ]
    changes += [(3, b"a@x", "REMOVE"), (3, b"c@x", "REMOVE"), (4, b"b@x", "ADD")]
    expected = [
        ("L", date(2024, 1, day), sha256(email).hexdigest(), operation)
        for day, email, operation in changes
    ]
    assert_rows(advertising.audience_list_sync(spark, made.path), expected)


def test_row_routing(spark, made):
    defaults = {
        "created_date": datetime(2024, 6, 28, 9),
        "coverage_territory": "US",
        "company_name": "Marine Ltd",
    }
    overrides = [
        {"gross_written_premium": Decimal(50_000), "coverage_territory": None},
        {"gross_written_premium": Decimal("50000.01"), "coverage_territory": "us"},
        {
            "policy_end_date": date(2025, 1, 1),
            "created_date": datetime(2024, 6, 28, 17),
        },
    ]
    made.add(
        "policy_history",
        [
            {"policy_id": i, **defaults, **override}
            for i, override in enumerate(overrides)
        ],
    )
    assert_rows(
        control.row_routing(spark, made.path),
        [
            (0, ["standard"], ["standard"], ["standard"]),
            (
                1,
                ["review", "reinsure"],
                ["reinsure", "review"],
                ["review", "reinsure", "review"],
            ),
            (2, ["marine"], ["after_hours", "marine"], ["marine", "after_hours"]),
        ],
    )


def test_datetime_profile(spark, made):
    sunday = datetime(2023, 12, 31, 23)
    wednesday = datetime(2024, 1, 3, 22)
    rows = [
        {"created_date": sunday, "policy_end_date": date(2024, 3, 5)},
        {"created_date": wednesday},
    ]
    made.add("policy_history", rows)
    assert_rows(
        quality.profile_datetime(spark, made.path),
        [
            ("created_date", sunday, wednesday, 2, 2023, 1, 2),
            (
                "policy_end_date",
                datetime(2024, 3, 5),
                datetime(2024, 3, 5),
                0,
                2024,
                3,
                1,
            ),
            ("policy_start_date", *[None] * 6),
            ("updated_date", *[None] * 6),
        ],
    )


def test_topic_schema_sample_check(spark, made):
    values = {10: b"\0\0\0\0\0", 13: b"text", 109: b"\0\0\0\1\0"}
    defaults = {"topic": "t", "partition_id": 0, "msg_ts": NOON}
    made.add(
        "topic_messages",
        [
            {**defaults, "msg_offset": offset, "msg_value": value}
            for offset, value in values.items()
        ],
    )
    samples = [
        (10, 10, 0),
        (12, 13, None),
        *((probe_offset, 109, 256) for probe_offset in range(14, 110, 2)),
    ]
    assert_rows(
        topics.topic_schema_sample_check(spark, made.path),
        [("t", 0, *row, True) for row in samples],
    )


@pytest.mark.parametrize(
    ("rows", "positions"), [(7, [0, 1, 3, 5]), (199, [0, 49, 99, 149]), (2, [0, 1])]
)
def test_stepped_sample_selects_evenly_spaced_rows(spark, made, rows, positions):
    made.add(
        "policy_history", [{"policy_id": i, "created_date": NOON} for i in range(rows)]
    )
    sampled_rows = quality.policy_stepped_sample(spark, made.path, size=4).collect()
    assert sorted(row.policy_id for row in sampled_rows) == positions


def test_rule_columns_accept_string_or_list(spark, made, out):
    made.add(
        "crm_contacts",
        [{"email": email, "phone": "1"} for email in (None, None, "", "a")],
    )
    column_specs = {"name": "email", "list": ["email"]}
    rule_types = ("not_null", "completeness", "unique")
    rules = [
        {
            "name": f"{rule_type} {spec}",
            "type": rule_type,
            "columns": column_specs[spec],
        }
        for rule_type in rule_types
        for spec in column_specs
    ]
    rules.append(
        {"name": "several", "type": "not_null", "columns": ["phone", "email", "tier"]}
    )
    metrics = {
        "not_null": (2, 4, 0.5, None),
        "completeness": (2, 4, 0.5, 0.5),
        "unique": (1, 4, 0.25, None),
    }
    expected = [
        (f"{rule_type} {spec}", "email", *metrics[rule_type], False)
        for rule_type in rule_types
        for spec in column_specs
    ]
    expected += [
        ("several", "phone", 0, 4, 0.0, None, False),
        ("several", "email", 2, 4, 0.5, None, False),
    ]
    assert_rows(
        quality.quality_rule_details(spark, made.path, str(out), rules=rules), expected
    )
    assert any(
        '"absent":["tier"]' in rule["details"]
        for rule in read_json(out / "report.json")["rules"]
    )
