"""Validation checks that run before the policy load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadwright.functions.columns import sum_or_zero
from loadwright.functions.paths import matches_glob
from loadwright.operators.frames import union_all
from loadwright.operators.gates import (
    check_row_count,
    enforce_checks,
    check_freshness,
    with_summary_check,
)
from loadwright.operators.listings import filter_by_bucket
from loadwright.operators.schemas import RequiredColumn, check_required_columns
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import get_lookup_table
from loadwright.sources.filesystem import write_json
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder

DEPENDENCIES = ("policy_freshness", "broker_data", "file_feed")
POLICY_COLUMNS = (
    RequiredColumn("policy_number", "varchar", nullable=False),
    RequiredColumn("company_name", "varchar", nullable=False),
    RequiredColumn("created_date", "timestamp", nullable=False),
)
POLICY_TYPE_COLUMNS = (RequiredColumn("policy_type", "varchar", nullable=False),)


def policy_validation_gate(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
    min_dependencies: int = 2,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Validate source freshness, upstream dependencies and schema before the policy load starts.

    Results are written to ``validation_summary.json``. With ``stop_on_failure``, an overall failure raises an error.
    """
    output = resolve_output_folder(spark, output, "policy_validation_gate")
    policies = read_table(spark, tables, "policy_history")
    lookups = read_table(spark, tables, "policy_lookups")
    feed_pattern = (
        f"daily_feeds/{as_of - timedelta(days=1):%Y-%m-%d}/policy_updates_*.csv"
    )
    uploads = filter_by_bucket(read_table(spark, tables, "stored_objects"), "uploads")
    feed_files = uploads.where(matches_glob(col("object_key"), feed_pattern))
    check_results = [
        check_freshness(policies, "source", "created_date", as_of),
        check_freshness(policies, "policy_freshness", "updated_date", as_of),
        check_row_count(get_lookup_table(lookups, "brokers"), "broker_data"),
        check_row_count(feed_files, "file_feed", time_column="modified_at"),
        _check_schema(policies, get_lookup_table(lookups, "policy_types")),
    ]
    checks = checkpoint(union_all(check_results))
    checks = with_summary_check(
        checks, "dependencies", DEPENDENCIES, min_dependencies, required=["broker_data"]
    )
    checks = checkpoint(
        with_summary_check(checks, "overall", ["source", "dependencies", "schema"])
    )

    summary = {"as_of": as_of, "checks": [row.asDict() for row in checks.collect()]}
    write_json(spark, f"{output}/validation_summary.json", summary)
    if stop_on_failure:
        enforce_checks(checks.where(~col("check_name").isin(*DEPENDENCIES)))
    return checks


def _check_schema(policies: DataFrame, policy_types: DataFrame) -> DataFrame:
    column_checks = check_required_columns(policies, POLICY_COLUMNS)
    return column_checks.union(
        check_required_columns(policy_types, POLICY_TYPE_COLUMNS)
    ).agg(
        lit("schema").alias("check_name"),
        sum_or_zero("null_count").alias("observed"),
        (count("issue") == 0).alias("passed"),
    )
