"""Policy loading and related extracts, validation checks and reports."""

from loadwright.plans.policies.extract import (
    policy_business_metrics,
    policy_extract,
    policy_record_text,
)
from loadwright.plans.policies.metadata import policy_run_metadata
from loadwright.plans.policies.notices import policy_load_notices
from loadwright.plans.policies.text_checks import (
    text_duplicate_policies,
    text_extract_quality_report,
    text_premium_ranges,
    text_record_checks,
)
from loadwright.plans.policies.text_load import policy_history_text_load
from loadwright.plans.policies.validation import policy_validation_gate

__all__ = [
    "policy_business_metrics",
    "policy_extract",
    "policy_history_text_load",
    "policy_load_notices",
    "policy_record_text",
    "policy_run_metadata",
    "policy_validation_gate",
    "text_duplicate_policies",
    "text_extract_quality_report",
    "text_premium_ranges",
    "text_record_checks",
]
