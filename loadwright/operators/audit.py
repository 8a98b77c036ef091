"""Metrics derived from workflow audit events: durations, outcomes, transfers, errors and service responses.

Events may be missing, late or duplicated. They are therefore paired using conditional aggregates over event time,
which are unaffected by arrival order and duplicates.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    lit,
    nanvl,
    when,
)
from pyspark.sql.types import DataType

from loadwright.errors import require_choice
from loadwright.functions.columns import all_of, is_true, sum_or_zero
from loadwright.functions.error_messages import (
    error_code,
    extract_error_field,
    error_type,
)
from loadwright.functions.json_values import (
    json_integer,
    json_string,
    json_value,
    parse_json,
)
from loadwright.functions.times import seconds_between
from loadwright.operators.frames import evaluate_once

RUN_KEY_COLUMNS = ["dag_id", "run_id"]

# Task and task group event types combine the level with a lifecycle event, e.g. TASK_GROUP_START.
TASK_LEVELS = ("task", "task_group")
_LIFECYCLE_EVENT_TYPES = ("START", "END", "SUCCESS", "FAILURE", "RETRY", "SKIP")

# Lifecycle events that determine the outcome. Timestamp ties are resolved in the order listed.
_OUTCOME_BY_EVENT_TYPE = {"FAILURE": "failed", "SUCCESS": "success", "SKIP": "skipped"}
_BYTES_PER_MEGABYTE = 2**20


class PathCheck(NamedTuple):
    """A JSON path to extract, its data type and its expected value. An ``expected`` of None skips the comparison."""

    path: str
    data_type: str = "string"
    expected: Any = None


def compute_task_durations(events: DataFrame, unit: str = "task") -> DataFrame:
    """Compute start, end, ``attempts``, ``elapsed_seconds`` and ``outcome`` per ``task`` or ``task_group`` in a run."""
    require_choice("unit", unit, TASK_LEVELS)
    event_types = {
        suffix: f"{unit.upper()}_{suffix}" for suffix in _LIFECYCLE_EVENT_TYPES
    }
    lifecycle_events = events.where(
        col(f"{unit}_id").isNotNull() & col("event_type").isin(*event_types.values())
    )
    started_at = F.min(_event_timestamp(event_types["START"]))
    ended_at = F.max(_event_timestamp(event_types["END"]))
    outcome_ts = F.max(
        _event_timestamp(*(event_types[suffix] for suffix in _OUTCOME_BY_EVENT_TYPE))
    )
    outcomes = [
        when(F.max(_event_timestamp(event_types[suffix])) == outcome_ts, name)
        for suffix, name in _OUTCOME_BY_EVENT_TYPE.items()
    ]
    return lifecycle_events.groupBy(*RUN_KEY_COLUMNS, f"{unit}_id").agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        count_distinct(_event_timestamp(event_types["START"])).alias("attempts"),
        _elapsed_seconds(started_at, ended_at).alias("elapsed_seconds"),
        coalesce(*outcomes, lit("unfinished")).alias("outcome"),
    )


def summarize_runs(events: DataFrame, sla_seconds: float) -> DataFrame:
    """Return each run's task counts, ``success``, ``elapsed_seconds`` and whether it missed the SLA.

    A task counts as succeeded if any of its attempts succeeded.
    """
    outcome_event_types = ("TASK_SUCCESS", "TASK_FAILURE", "JOB_SUCCESS", "JOB_FAILURE")
    tasks = events.groupBy(*RUN_KEY_COLUMNS, "task_id").agg(
        *(
            bool_or(col("event_type") == name).alias(name)
            for name in outcome_event_types
        ),
        F.min(_event_timestamp("JOB_START")).alias("started"),
        F.max(_event_timestamp("JOB_END")).alias("ended"),
    )
    is_task = col("task_id").isNotNull()
    failed_count = count_if(is_task & col("TASK_FAILURE") & ~col("TASK_SUCCESS"))
    elapsed = _elapsed_seconds(F.min("started"), F.max("ended"))
    return tasks.groupBy(*RUN_KEY_COLUMNS).agg(
        count("task_id").alias("tasks"),
        count_if(is_task & col("TASK_SUCCESS")).alias("succeeded"),
        failed_count.alias("failed"),
        ((failed_count == 0) & bool_or("JOB_SUCCESS") & ~bool_or("JOB_FAILURE")).alias(
            "success"
        ),
        elapsed.alias("elapsed_seconds"),
        (elapsed > sla_seconds).alias("sla_missed"),
    )


def rollup_results(
    results: DataFrame,
    keys: Sequence[str],
    is_success: Column,
    *measures: Column,
    tolerated_failures: int = 0,
) -> DataFrame:
    """Return ``total``, ``succeeded`` and ``failed`` counts, a ``success`` flag and any ``measures`` per group."""
    failed_count = count_if(~is_true(is_success))
    return results.groupBy(*keys).agg(
        count("*").alias("total"),
        count_if(is_success).alias("succeeded"),
        failed_count.alias("failed"),
        (failed_count <= tolerated_failures).alias("success"),
        *measures,
    )


def summarize_transfers_by_destination(events: DataFrame) -> DataFrame:
    """Compute transfer volume and throughput per destination from the ``details`` of task success and failure events.

    A transfer is ``verified`` if it succeeded and the number of bytes transferred equals the file size.
    """
    completion_events = events.where(
        col("event_type").isin("TASK_SUCCESS", "TASK_FAILURE")
    ).distinct()
    details = col("_details")
    duration = col("duration_seconds")
    byte_count = json_integer(details, "result.bytes_transferred")
    is_complete = (col("event_type") == "TASK_SUCCESS") & (
        byte_count == json_integer(details, "result.file_size")
    )
    transfers = evaluate_once(
        completion_events, _details=parse_json(col("details"))
    ).select(
        json_string(details, "result.destination").alias("destination"),
        when(is_complete, byte_count).alias("bytes"),
        when(~isnan(duration), duration).alias("seconds"),
    )
    is_verified = col("bytes").isNotNull()
    total_seconds = nanvl(F.sum(when(is_verified, col("seconds"))), lit(0.0))
    throughput = when(
        total_seconds > 0, F.sum("bytes") / _BYTES_PER_MEGABYTE / total_seconds
    ).otherwise(0.0)
    measures = sum_or_zero("bytes").alias("total_bytes"), throughput.alias(
        "mb_per_second"
    )
    report = rollup_results(transfers, ["destination"], is_verified, *measures)
    return report.withColumnsRenamed({"total": "transfers", "succeeded": "verified"})


def summarize_errors(events: DataFrame) -> DataFrame:
    """Count distinct error events and affected ``workflows`` by type, code and field, with a ``last_seen`` time."""
    message = col("error_message")
    group_columns = (
        error_type(message).alias("error_type"),
        error_code(message).alias("error_code"),
        extract_error_field(message).alias("field_name"),
    )
    return (
        events.where(message.isNotNull())
        .distinct()
        .groupBy(*group_columns)
        .agg(
            count("*").alias("errors"),
            count_distinct("dag_id").alias("workflows"),
            F.max("event_ts").alias("last_seen"),
        )
    )


def with_path_checks(
    df: DataFrame, json_column: str, checks: Mapping[str, PathCheck]
) -> DataFrame:
    """Extract one column per check from ``json_column`` and add ``matched``, true if all expected values match."""
    values = {
        name: json_value(
            col("_document"), check.path, DataType.fromDDL(check.data_type)
        )
        for name, check in checks.items()
    }
    all_match = all_of(
        col(name) == check.expected
        for name, check in checks.items()
        if check.expected is not None
    )
    parsed = evaluate_once(df, _document=parse_json(col(json_column)))
    return (
        parsed.withColumns(values)
        .withColumn("matched", is_true(all_match))
        .drop("_document")
    )


def _event_timestamp(*event_types: str) -> Column:
    return when(col("event_type").isin(*event_types), col("event_ts"))


def _elapsed_seconds(start: Column, end: Column) -> Column:
    return when(end >= start, seconds_between(start, end).cast("double"))
