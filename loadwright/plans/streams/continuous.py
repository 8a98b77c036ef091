"""The platform's streaming jobs.

Each job processes all available data and returns a snapshot of its result table. Rerunning with the same ``output``
resumes from the previous run. ``files_per_batch`` limits the micro-batch size and does not affect results.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from loadwright.errors import DeliveryError
from loadwright.functions.columns import sum_or_zero
from loadwright.functions.paths import file_name, matches_glob
from loadwright.functions.predicates import Condition, compile_condition
from loadwright.functions.text import is_full_match
from loadwright.operators.callbacks import MessageProcessor
from loadwright.operators.frames import to_struct_type, union_all
from loadwright.operators.listings import filter_by_bucket
from loadwright.operators.rules import rules_from_specs
from loadwright.plans.crm.changes import CONTACT_LOG
from loadwright.sources.audit_log import EVENT_SCHEMA
from loadwright.sources.tables import read_table, stream_table
from loadwright.sources.topics import MESSAGE_SCHEMA
from loadwright.streaming.batches import BatchHandler
from loadwright.streaming.fanout import FolderDestination, fan_out
from loadwright.streaming.quality import monitor_quality
from loadwright.streaming.queues import consume_queue
from loadwright.streaming.readiness import track_readiness
from loadwright.streaming.upserts import merge_change_stream
from loadwright.workspace import resolve_output_folder

LISTING_SCHEMA = "object_key string, bucket_name string, size_bytes bigint, modified_at timestamp_ntz"
LOAD_SCHEMA = (
    "load_seq bigint, load_op string, contact_id bigint, customer_id bigint, first_name string, last_name string,"
    " email string, phone string, age string, balance string, signup_date string, lead_score string,"
    " received_at timestamp_ntz"
)
LOAD_RULES = (
    {"name": "id_not_null", "type": "not_null", "columns": ["contact_id"]},
    {
        "name": "known_operation",
        "type": "pattern",
        "column": "load_op",
        "pattern": "(?i-u)insert|update|upsert|delete",
        "whole": True,
    },
    {"name": "seq_unique", "type": "unique", "columns": ["load_seq"]},
    {
        "name": "email_complete",
        "type": "not_null",
        "columns": ["email"],
        "tolerance": 0.05,
    },
)
NON_DEBUG_FILTER = {"field": "log_level", "operator": "not_equals", "value": "DEBUG"}


def read_work_item(value: bytes | None) -> dict[str, Any]:
    """Parse a work item as a JSON object and return its required ``event_type`` and ``record_count`` fields."""
    item = json.loads((value or b"").decode(), parse_constant=_reject_json_constant)
    if not isinstance(item, dict) or not isinstance(item.get("event_type"), str):
        raise ValueError("a work item needs an event_type")
    if (
        type(item.get("record_count")) is not int
        or not 0 <= item["record_count"] < 2**63
    ):
        raise ValueError(
            "a work item needs a record_count that is a whole number from 0"
        )
    return {"event_type": item["event_type"], "record_count": item["record_count"]}


def stream_message_processing(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str = "work.queue",
    processor: MessageProcessor = read_work_item,
    result_schema: str = "event_type string, record_count bigint",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply ``processor`` once to each work queue message, recording its errors without stopping the stream."""
    output = resolve_output_folder(spark, output, "stream_message_processing")
    messages = stream_table(
        spark, tables, "topic_messages", MESSAGE_SCHEMA, files_per_batch
    )
    results = consume_queue(
        messages.where(col("topic") == topic), processor, result_schema, output
    )
    return results.select(
        "partition_id",
        "msg_offset",
        "ok",
        *to_struct_type(result_schema).names,
        "failed_value",
        "error",
    )


def stream_feed_readiness(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    name_pattern: str = "policy_updates_*.csv",
    min_bytes: int = 100,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor incoming uploads and report whether and when each daily folder's feed became ready."""
    output = resolve_output_folder(spark, output, "stream_feed_readiness")
    key = col("object_key")
    uploads = filter_by_bucket(
        stream_table(spark, tables, "stored_objects", LISTING_SCHEMA, files_per_batch),
        "uploads",
    )
    files = uploads.where(is_full_match(key, "daily_feeds/[^/]+/[^/]+"))
    is_valid_file = matches_glob(file_name(key), name_pattern) & (
        col("size_bytes") >= min_bytes
    )
    readiness = track_readiness(files, split(key, "/")[1], is_valid_file, output)
    return readiness.withColumnsRenamed(
        {"feed": "folder", "first_valid_at": "ready_at"}
    )


def unreachable_destination(batch: DataFrame, batch_id: int) -> None:
    """Simulate an unavailable sink to verify that its failures do not affect the other sinks."""
    raise DeliveryError(f"this destination is down and cannot take batch {batch_id}")


def stream_audit_fanout(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    keep: Condition = NON_DEBUG_FILTER,
    further_destinations: Mapping[str, BatchHandler] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fan out audit events to a Parquet ``table``, a JSON Lines ``log`` and any additional sinks.

    Return delivered and failed event counts by destination, event type and log level.
    ``further_destinations`` defaults to a single sink, ``broken``, which always fails.
    """
    output = resolve_output_folder(spark, output, "stream_audit_fanout")
    events = stream_table(
        spark, tables, "audit_events", EVENT_SCHEMA, files_per_batch
    ).where(compile_condition(keep))
    file_sinks = {
        "table": FolderDestination(spark, f"{output}/table", EVENT_SCHEMA, "parquet"),
        "log": FolderDestination(spark, f"{output}/log", EVENT_SCHEMA, "json"),
    }
    extra_sinks = (
        {"broken": unreachable_destination}
        if further_destinations is None
        else further_destinations
    )
    group_columns = ["event_type", "log_level"]
    failures = fan_out(
        events, {**extra_sinks, **file_sinks}, output, count_by=group_columns
    )
    deliveries = [
        sink.read().select(
            lit(name).alias("destination"), *group_columns, lit(1).alias("delivered")
        )
        for name, sink in file_sinks.items()
    ]
    return (
        union_all([*deliveries, failures])
        .groupBy("destination", *group_columns)
        .agg(
            sum_or_zero("delivered").alias("delivered"),
            sum_or_zero("failed").alias("failed"),
        )
    )


def stream_quality_monitor(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    rules: Sequence[Mapping[str, Any]] = LOAD_RULES,
    threshold: float = 0.95,
    stop_below_threshold: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming change records against ``rules`` and store the results by date received."""
    output = resolve_output_folder(spark, output, "stream_quality_monitor")
    changes = stream_table(spark, tables, "contact_loads", LOAD_SCHEMA, files_per_batch)
    received_date = col("received_at").cast("date")
    results = monitor_quality(
        changes,
        rules_from_specs(rules),
        received_date,
        output,
        threshold,
        stop_below_threshold,
    )
    return results.withColumnsRenamed(
        {"period": "received_day", "period_passed": "day_passed"}
    )


def stream_contact_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the change stream into the published contact table, handling late and duplicate records."""
    output = resolve_output_folder(spark, output, "stream_contact_upsert")
    contacts = read_table(spark, tables, "crm_contacts").select(
        CONTACT_LOG.key, *CONTACT_LOG.columns
    )
    changes = stream_table(spark, tables, "contact_loads", LOAD_SCHEMA, files_per_batch)
    return merge_change_stream(contacts, changes, CONTACT_LOG, output)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
