"""Data quality rules, table checks, sampling and profiling."""

from loadwright.plans.quality.profiles import (
    bi_extract_schema,
    profile_approx_distinct,
    profile_approx_quartiles,
    profile_columns,
    profile_datetime,
    profile_numeric,
    profile_text,
)
from loadwright.plans.quality.samples import policy_stepped_sample, quality_sample
from loadwright.plans.quality.suites import (
    contact_quality_suite,
    policy_quality_suite,
    policy_row_quarantine,
    quality_rule_details,
)
from loadwright.plans.quality.table_checks import (
    load_condition_checks,
    referential_orphans,
    required_column_check,
    table_readiness,
)

__all__ = [
    "bi_extract_schema",
    "contact_quality_suite",
    "load_condition_checks",
    "policy_quality_suite",
    "policy_row_quarantine",
    "policy_stepped_sample",
    "profile_approx_distinct",
    "profile_approx_quartiles",
    "profile_columns",
    "profile_datetime",
    "profile_numeric",
    "profile_text",
    "quality_rule_details",
    "quality_sample",
    "referential_orphans",
    "required_column_check",
    "table_readiness",
]
