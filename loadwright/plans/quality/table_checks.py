"""Table-level checks for referential integrity, required columns and load readiness."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators.frames import union_all
from loadwright.operators.gates import (
    enforce_checks,
    check_aggregates,
    check_table_readiness,
)
from loadwright.operators.orphans import ForeignKey, build_orphan_report
from loadwright.operators.schemas import (
    RequiredColumn,
    check_required_columns,
    enforce_required_columns,
)
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import LOOKUPS, get_lookup_table
from loadwright.sources.tables import read_table, read_table_if_present
from loadwright.workspace import checkpoint

# Table name -> (column name, data type, nullable) for each required column.
REQUIRED_COLUMNS = {
    "policy_history": (
        ("policy_number", "varchar", False),
        ("company_name", "varchar", False),
        ("created_date", "timestamp", False),
        ("policy_type_id", "integer", True),
        ("policy_end_date", "timestamp", True),
        ("policy_status", "varchar", False),
        ("account_number", "varchar", False),
    ),
    "policy_lookups": (
        ("lookup_id", "integer", False),
        ("lookup_name", "varchar", False),
    ),
}
UPSTREAM_TABLES = {
    "policy_history": {
        "where": {"field": "policy_status", "value": "ACTIVE"},
        "time_column": "created_date",
    },
    "crm_contacts": {
        "where": {"field": "email", "operator": "not_null"},
        "time_column": "created_at",
    },
    "audit_events": {
        "where": {"field": "log_level", "value": "ERROR"},
        "time_column": "event_ts",
    },
    "events": {"time_column": "ts"},
    "daily_reports": {"time_column": "created_at"},
}

# Check name -> (aggregate expression, comparison operator, expected value).
LOAD_EXPECTATIONS = {
    "enough_records": ("count(*)", "greater_equal", 100),
    "no_missing_ids": ("count_if(contact_id IS NULL)", "equals", 0),
    "no_missing_emails": ("count_if(email IS NULL)", "equals", 0),
    "some_deletes": ("count_if(load_op = 'delete')", "greater_than", 0),
    "no_resent_records": ("count(*) - count(DISTINCT load_seq)", "equals", 0),
}


def referential_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Report orphaned foreign keys from policies to lookups, endorsements to policies, and contacts to referrers."""
    policies = read_table(spark, tables, "policy_history")
    lookups = read_table(spark, tables, "policy_lookups")
    endorsements = read_table(spark, tables, "policy_endorsements")
    contacts = read_table(spark, tables, "crm_contacts")
    foreign_keys = [
        ForeignKey(table, policies, key, get_lookup_table(lookups, table), key)
        for table, (key, _) in LOOKUPS.items()
    ]
    foreign_keys.append(
        ForeignKey("endorsements", endorsements, "policy_id", policies, "policy_id")
    )
    foreign_keys.append(
        ForeignKey("referrers", contacts, "referrer_id", contacts, "contact_id")
    )
    return build_orphan_report(foreign_keys)


def required_column_check(
    spark: SparkSession,
    tables: str,
    *,
    required: Mapping[str, Sequence[tuple[str, str, bool]]] = REQUIRED_COLUMNS,
    fail_on_mismatch: bool = False,
) -> DataFrame:
    """Validate the presence, data type and nullability of required columns, reporting mismatches in ``issue``."""
    results = union_all(
        check_required_columns(
            read_table(spark, tables, table),
            [RequiredColumn(*spec) for spec in column_specs],
        ).select(lit(table).alias("table_name"), "*")
        for table, column_specs in required.items()
    )
    if fail_on_mismatch:
        results = checkpoint(results)
        enforce_required_columns(results)
    return results


def table_readiness(
    spark: SparkSession,
    tables: str,
    *,
    upstream: Mapping[str, Mapping[str, Any]] = UPSTREAM_TABLES,
    min_rows: int = 100,
    max_age_hours: float = 25,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check that each upstream table exists and meets the filtered row count and freshness thresholds for a load."""
    defaults = {"as_of": as_of, "min_rows": min_rows, "max_age_hours": max_age_hours}
    return union_all(
        check_table_readiness(
            spark,
            name,
            read_table_if_present(spark, tables, name),
            **{**defaults, **requirements},
        )
        for name, requirements in upstream.items()
    )


def load_condition_checks(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "contact_loads",
    expectations: Mapping[str, tuple[str, str, Any]] = LOAD_EXPECTATIONS,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Validate a pending load's aggregates against ``expectations``, like a scheduler's precondition check."""
    checks = check_aggregates(read_table(spark, tables, table), expectations)
    if stop_on_failure:
        checks = checkpoint(checks)
        enforce_checks(checks)
    return checks
