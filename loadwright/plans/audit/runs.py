"""Workflow run reports built from audit events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from loadwright.operators import audit
from loadwright.operators.quantiles import exact_quantiles
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint

SERVICE_LEVEL_SECONDS = 30 * 60

# Maps each output column to (JSON path, data type, optional expected value).
RESPONSE_PATHS = {
    "status": ("response.status", "string", "ready"),
    "first_state": ("response.jobs[0].state", "string", "done"),
    "second_rows": ("response.jobs[1].rows", "bigint"),
}


def audit_task_durations(
    spark: SparkSession, tables: str, *, unit: str = "task"
) -> DataFrame:
    """Compute the timings, attempts and outcome of each ``task`` or ``task_group`` run from its audit events."""
    return audit.compute_task_durations(read_table(spark, tables, "audit_events"), unit)


def audit_run_rollup(
    spark: SparkSession,
    tables: str,
    *,
    service_level_seconds: float = SERVICE_LEVEL_SECONDS
) -> DataFrame:
    """Aggregate task results per run and flag runs that failed or missed the SLA."""
    return audit.summarize_runs(
        read_table(spark, tables, "audit_events"), service_level_seconds
    )


def audit_workflow_health(
    spark: SparkSession,
    tables: str,
    *,
    service_level_seconds: float = SERVICE_LEVEL_SECONDS
) -> DataFrame:
    """Summarize runs per workflow: successes, SLA misses, and median and p95 duration."""
    runs = checkpoint(
        audit_run_rollup(spark, tables, service_level_seconds=service_level_seconds)
    )
    counts = audit.rollup_results(
        runs, ["dag_id"], col("success"), count_if("sla_missed").alias("late")
    )
    durations = exact_quantiles(
        runs,
        ["dag_id"],
        "elapsed_seconds",
        {"median_seconds": 0.5, "p95_seconds": 0.95},
    )
    return (
        counts.withColumnRenamed("total", "runs")
        .drop("success")
        .join(durations, "dag_id", "left")
    )


def transfer_report(
    spark: SparkSession, tables: str, *, task: str = "send_files"
) -> DataFrame:
    """Verify logged file transfers by size and report volume and throughput per destination."""
    return audit.summarize_transfers_by_destination(
        read_table(spark, tables, "audit_events").where(col("task_id") == task)
    )


def crm_error_triage(spark: SparkSession, tables: str) -> DataFrame:
    """Count load errors by type, code and field so the most frequent can be fixed first."""
    return audit.summarize_errors(read_table(spark, tables, "audit_events"))


def response_path_checks(
    spark: SparkSession,
    tables: str,
    *,
    task: str = "poll_service",
    paths: Mapping[str, Sequence] = RESPONSE_PATHS
) -> DataFrame:
    """Extract fields from a polling task's logged JSON responses and compare them with the expected values."""
    events = read_table(spark, tables, "audit_events")
    responses = events.where((col("task_id") == task) & col("details").isNotNull())
    checks = {name: audit.PathCheck(*spec) for name, spec in paths.items()}
    results = audit.with_path_checks(responses, "details", checks)
    return results.select("dag_id", "run_id", "event_ts", *paths, "matched")
