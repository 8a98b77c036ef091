"""Test audit reports on runs with missing events, duplicate events and tied timestamps."""

from datetime import timedelta

import pytest

from loadwright.plans import audit, get_all_jobs
from tests.support import NOON, assert_equals_sql, assert_rows


def event(run_id, event_type, offset_seconds, **columns):
    event_ts = NOON + timedelta(seconds=offset_seconds)
    return {
        "dag_id": "load",
        "run_id": run_id,
        "event_type": event_type,
        "event_ts": event_ts,
        "log_level": "INFO",
        **columns,
    }


# Synthetic runs that intentionally include errors and truncated details JSON.
EVENTS = [
    event("on time", "JOB_START", 0),
    event("on time", "JOB_SUCCESS", 1800),
    event("on time", "JOB_END", 1800),
    event("late", "JOB_START", 0),
    event("late", "TASK_GROUP_START", 1, task_group_id="work"),
    event("late", "TASK_GROUP_SUCCESS", 3, task_group_id="work"),
    event("late", "TASK_GROUP_FAILURE", 3, task_group_id="work"),
    event("late", "TASK_GROUP_END", 3.5, task_group_id="work"),
    event("late", "JOB_SUCCESS", 1800),
    event("late", "JOB_END", 1800.000001),
    event("broken", "TASK_END", 0, task_id="send_files"),
    event("broken", "TASK_START", 1, task_id="send_files"),
    event(
        "broken",
        "TASK_FAILURE",
        2,
        task_id="send_files",
        details='{"result": ',
        error_message="Field:\n x INVALID",
    ),
    event("broken", "JOB_FAILURE", 3),
    event("running", "JOB_START", 0),
]


@pytest.mark.parametrize("name", audit.__all__)
def test_audit_jobs_match_sql_on_edge_cases(spark, made, name):
    made.add("audit_events", EVENTS * 2)
    job = getattr(audit, name)
    assert_equals_sql(job(spark, made.path), made, get_all_jobs(job))


def test_task_durations_support_task_groups(spark, made):
    made.add("audit_events", EVENTS)
    durations_df = audit.audit_task_durations(spark, made.path, unit="task_group").drop(
        "started_at", "ended_at"
    )
    assert_rows(durations_df, [("load", "late", "work", 1, 2.5, "failed")])


def test_notifications_distinguish_late_and_overdue_runs_without_duplicates(
    spark, made, out
):
    def run_notifications_at(seconds):
        outbox_df = audit.run_notifications(
            spark, made.path, str(out), as_of=NOON + timedelta(seconds=seconds)
        )
        return outbox_df.select("subject", "channel")

    made.add(
        "audit_events",
        [*EVENTS, event("running", "TASK_FAILURE", 5, task_id="extract")],
    )
    initial_alerts = [
        ("load did not succeed: run broken", channel)
        for channel in ("chat", "email", "pager")
    ]
    initial_alerts.append(("load was late: run late", "chat"))
    assert_rows(run_notifications_at(1800), initial_alerts)
    overdue_alerts = [
        ("load is overdue: run running", channel)
        for channel in ("chat", "email", "pager")
    ]
    for seconds in (1801, 9000):
        assert_rows(run_notifications_at(seconds), initial_alerts + overdue_alerts)
