"""Reporting jobs for the workflow audit trail."""

from loadwright.plans.audit.notifications import run_notifications
from loadwright.plans.audit.runs import (
    audit_run_rollup,
    audit_task_durations,
    audit_workflow_health,
    crm_error_triage,
    response_path_checks,
    transfer_report,
)

__all__ = [
    "audit_run_rollup",
    "audit_task_durations",
    "audit_workflow_health",
    "crm_error_triage",
    "response_path_checks",
    "run_notifications",
    "transfer_report",
]
