"""Data quality rules and validation jobs for the contact and policy tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, when

from loadwright.errors import CheckFailed
from loadwright.operators.rules import COLUMN_DETAILS_SCHEMA, rules_from_specs
from loadwright.operators.suite import run_suite, with_failed_rules
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import LOOKUPS, get_lookup_table
from loadwright.sources.datasets import (
    Source,
    read_configured_source,
    store,
    write_dataset,
)
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

RuleSpecs = Sequence[Mapping[str, Any]]

EMAIL_PATTERN = r"[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[a-zA-Z]{2,}"
CONTACT_RULES = (
    {"name": "customer_id_not_null", "type": "not_null", "columns": ["customer_id"]},
    {"name": "email_unique", "type": "unique", "columns": ["email"]},
    {
        "name": "age_range",
        "type": "range",
        "column": "age",
        "min_value": 18,
        "max_value": 120,
    },
    {
        "name": "email_pattern",
        "type": "pattern",
        "column": "email",
        "pattern": EMAIL_PATTERN,
        "whole": True,
    },
    {
        "name": "data_completeness",
        "type": "completeness",
        "columns": ["customer_id", "last_name", "email"],
    },
)
CONTACT_COLUMN_RULES = (
    {"name": "email_present", "type": "not_null", "columns": "email"},
    {"name": "keys_present", "type": "not_null", "columns": ["contact_id", "tier"]},
    {
        "name": "required",
        "type": "not_null",
        "columns": ["customer_id", "last_name", "balance"],
    },
    {"name": "phone_filled", "type": "completeness", "columns": "phone"},
    {
        "name": "profile_filled",
        "type": "completeness",
        "columns": ["first_name", "age", "fax", "tier"],
    },
    {"name": "customer_once", "type": "unique", "columns": "customer_id"},
)

# The rules are shared with other offices, whose policy tables also have account numbers and commissions.
POLICY_RULES = (
    {
        "name": "required",
        "type": "not_null",
        "columns": ["policy_status", "policy_start_date", "account_number"],
    },
    {
        "name": "unique_term",
        "type": "unique",
        "columns": ["policy_number", "policy_type_id"],
    },
    {
        "name": "premium_range",
        "type": "range",
        "column": "gross_written_premium",
        "min_value": 0,
    },
    {
        "name": "known_broker",
        "type": "referential",
        "column": "broker_id",
        "parent": "brokers",
        "parent_column": "broker_id",
    },
    {
        "name": "net_within_gross",
        "type": "forbidden",
        "condition": {"sql": "net_written_premium > gross_written_premium"},
    },
    {
        "name": "fresh",
        "type": "freshness",
        "column": "created_date",
        "max_age_hours": 24,
    },
    {
        "name": "commission_range",
        "type": "range",
        "column": "broker_commission",
        "min_value": 0,
    },
)
POLICY_ROW_RULES = (
    {
        "name": "null_record",
        "type": "not_null",
        "columns": ["policy_status", "policy_start_date", "gross_written_premium"],
    },
    {
        "name": "blank_company",
        "type": "forbidden",
        "condition": {"sql": "trim(company_name) = ''"},
    },
    {
        "name": "negative_premium",
        "type": "range",
        "column": "gross_written_premium",
        "min_value": 0,
    },
    {
        "name": "date_order",
        "type": "forbidden",
        "condition": {"sql": "policy_end_date <= policy_start_date"},
    },
)


def contact_quality_suite(
    spark: SparkSession,
    tables: str,
    *,
    source: Source | None = None,
    rules: RuleSpecs = CONTACT_RULES,
    threshold: float = 0.90,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the contact quality suite and compare its rule pass rate with ``threshold``.

    ``source`` overrides the default input with a table, a query or files.
    """
    contacts = (
        read_configured_source(spark, source)
        if source
        else read_table(spark, tables, "crm_contacts")
    )
    results = run_suite(contacts, rules_from_specs(rules), threshold, fail_on_error)
    completeness = when(col("rule_type") == "completeness", col("observed")).alias(
        "completeness"
    )
    return results.select(
        "rule_name",
        "violations",
        completeness,
        "passed",
        "total_count",
        "pass_rate",
        "suite_passed",
    )


def quality_rule_details(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    rules: RuleSpecs = CONTACT_COLUMN_RULES,
) -> DataFrame:
    """Return per-column results for the contact table's not-null, completeness and uniqueness rules.

    Each rule's full result is written to ``report.json``, including any columns missing from the table.
    """
    results = run_suite(
        read_table(spark, tables, "crm_contacts"), rules_from_specs(rules)
    )
    output = resolve_output_folder(spark, output, "quality_rule_details")
    write_report(spark, output, rules=[row.asDict() for row in results.collect()])
    column_violations = explode(
        from_json("details", COLUMN_DETAILS_SCHEMA)["violations"]
    ).alias("column_name", "violations")
    return (
        results.drop("violations")
        .select("*", column_violations)
        .select(
            "rule_name",
            "column_name",
            "violations",
            "total_count",
            (col("violations") / col("total_count")).alias("violation_share"),
            when(col("rule_type") == "completeness", col("observed")).alias(
                "completeness"
            ),
            "passed",
        )
    )


def policy_quality_suite(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    rules: RuleSpecs = POLICY_RULES,
    threshold: float = 0.95,
    as_of: datetime = AS_OF,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the policy quality suite. An evaluation error fails only that rule and is recorded in ``report.json``."""
    output = resolve_output_folder(spark, output, "policy_quality_suite")
    lookups = read_table(spark, tables, "policy_lookups")
    suite = rules_from_specs(
        rules,
        parents={table: get_lookup_table(lookups, table) for table in LOOKUPS},
        as_of=as_of,
    )
    results = run_suite(
        read_table(spark, tables, "policy_history"), suite, threshold, fail_on_error
    )
    write_report(spark, output, rules=[row.asDict() for row in results.collect()])
    has_error = col("error").isNotNull().alias("errored")
    return results.select(
        "rule_name", "observed", "passed", has_error, "pass_rate", "suite_passed"
    )


def policy_row_quarantine(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    rules: RuleSpecs = POLICY_ROW_RULES,
    max_reported: int = 100,
    continue_on_error: bool = True,
) -> DataFrame:
    """Split policies into valid and quarantined rows, tagging each row with the rules it failed.

    All rows are written to ``policies``, partitioned by ``destination``. The first ``max_reported`` quarantined
    rows are also written to ``error_report``. If ``continue_on_error`` is false and any row is quarantined,
    ``CheckFailed`` is raised after both writes.
    """
    output = resolve_output_folder(spark, output, "policy_row_quarantine")
    validated = with_failed_rules(
        read_table(spark, tables, "policy_history"), rules_from_specs(rules)
    )
    policies = store(validated, f"{output}/policies", split_by="destination")
    quarantined = policies.where(col("destination") == "quarantine")
    write_dataset(
        quarantined.orderBy("policy_id").limit(max_reported),
        f"{output}/error_report",
        "json",
        mode="replace",
    )
    if not continue_on_error and not quarantined.isEmpty():
        raise CheckFailed(
            f"some policies break the row rules; see {output}/error_report"
        )
    return policies.select("policy_id", "failed_rules", "destination")
