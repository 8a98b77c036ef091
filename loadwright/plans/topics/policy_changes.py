"""Policy topic jobs: decode change events, merge them into the policy table, and publish policies as events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    transform,
    when,
)

from loadwright.functions.columns import is_true
from loadwright.operators.frames import drop_null_records
from loadwright.operators.joins import lookup_side
from loadwright.operators.ordering import get_latest_per_key
from loadwright.operators.topic_schemas import decode_framed
from loadwright.sources.datasets import read_dataset, store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.sources.topics import OUTGOING_SCHEMA, publish_to_folder, to_messages
from loadwright.workspace import resolve_output_folder

CHANGE_TOPIC = "policy.changes"
CHANGE_FIELDS = "policy_number string, status string, premium_cents bigint"
ALL_CHANGE_FIELDS = f"{CHANGE_FIELDS}, territory string, renewed boolean, remark string"
EVENT_FIELDS = ("policy_number", "company_name", "policy_status", "policy_end_date")


def topic_avro_to_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
    fields: str = ALL_CHANGE_FIELDS,
) -> DataFrame:
    """Decode an Avro topic with multiple writer schema versions into a single typed table.

    Decoded rows are written to ``messages/outcome=decoded``. The other ``outcome`` partitions retain the raw payload.
    """
    output = resolve_output_folder(spark, output, "topic_avro_to_table")
    messages = _read_topic_values(spark, tables, topic).distinct()
    return _store_decoded(messages, tables, output, fields).drop("msg_ts", "msg_value")


def topic_policy_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str = CHANGE_TOPIC,
) -> DataFrame:
    """Update each policy's status and premium from its latest change event, if the event is newer than the row.

    The result is written to ``policies``. Undecodable messages are quarantined under ``messages``.
    """
    output = resolve_output_folder(spark, output, "topic_policy_merge")
    # Skip deduplication to avoid a shuffle: duplicate messages cannot affect which change is the latest.
    messages = _read_topic_values(spark, tables, topic)
    decoded = _store_decoded(messages, tables, output, CHANGE_FIELDS).where(
        col("outcome") == "decoded"
    )
    order_by = ["msg_ts", "partition_id", "msg_offset"]
    changes = drop_null_records(
        decoded.select("policy_number", "status", "premium_cents", *order_by)
    )
    latest_changes = lookup_side(
        get_latest_per_key(changes, ["policy_number"], order_by).drop(
            "partition_id", "msg_offset"
        )
    )

    has_newer_change = is_true(col("msg_ts") > coalesce("updated_date", "created_date"))
    current_premium_cents = (col("gross_written_premium") * 100).cast("bigint")
    merged = (
        read_table(spark, tables, "policy_history")
        .join(latest_changes, "policy_number", "left")
        .select(
            "policy_id",
            "policy_number",
            when(has_newer_change, col("status"))
            .otherwise(col("policy_status"))
            .alias("policy_status"),
            when(has_newer_change, col("premium_cents"))
            .otherwise(current_premium_cents)
            .alias("premium_cents"),
            has_newer_change.alias("changed"),
        )
    )
    return store(merged, f"{output}/policies")


def message_publish(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    topic: str = "policy.events",
) -> DataFrame:
    """Publish every policy as a keyed JSON message to the topic's outbox folder, and read the messages back."""
    output = resolve_output_folder(spark, output, "message_publish")
    policies = read_table(spark, tables, "policy_history")
    outbox = f"{output}/outbox/{topic}"
    attributes = {
        "source": lit("policy_history"),
        "territory": col("coverage_territory"),
    }
    messages = to_messages(policies, topic, col("policy_id"), EVENT_FIELDS, attributes)
    write_report(
        spark,
        output,
        topic=topic,
        published=publish_to_folder(messages, outbox, mode="replace"),
    )

    value = col("msg_value").cast("string")
    headers = transform(
        "headers",
        lambda header: concat_ws("=", header["header_key"], header["header_value"]),
    )
    published = read_dataset(spark, outbox, "parquet", OUTGOING_SCHEMA)
    return published.withColumn(
        "event", from_json(value, policies.select(*EVENT_FIELDS).schema)
    ).select(
        col("msg_key").cast("string"),
        "topic",
        value,
        "event.*",
        headers.alias("headers"),
    )


def _read_topic_values(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    messages = read_table(spark, tables, "topic_messages").where(col("topic") == topic)
    return messages.select("partition_id", "msg_offset", "msg_ts", "msg_value")


def _store_decoded(
    messages: DataFrame, tables: str, output: str, fields: str
) -> DataFrame:
    decoded = decode_framed(
        messages, read_table(messages.sparkSession, tables, "schema_registry"), fields
    )
    undecoded_payload = when(col("outcome") != "decoded", col("msg_value"))
    return store(
        decoded.withColumn("msg_value", undecoded_payload),
        f"{output}/messages",
        split_by="outcome",
    )
