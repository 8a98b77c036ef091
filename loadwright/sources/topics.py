"""Read from and publish to topics, and track their offsets.

Messages have the same schema whether they come from a broker or from a table copy of its topics. The Kafka
functions require Spark's ``spark-sql-kafka`` package on the classpath.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, convert_timezone, count, lit, struct

from loadwright.functions.json_values import to_json_object
from loadwright.operators.frames import create_local_df
from loadwright.sources.datasets import write_dataset
from loadwright.sources.versioned import VersionedTable

HEADERS_TYPE = "array<struct<header_key: string, header_value: binary>>"
OUTGOING_SCHEMA = (
    f"topic string, msg_key binary, msg_value binary, headers {HEADERS_TYPE}"
)
MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz, msg_key binary, msg_value binary,"
    f" headers {HEADERS_TYPE}"
)
LEDGER_SCHEMA = "topic string, partition_id bigint, next_offset bigint, status string, updated_at timestamp_ntz"

# Without a record limit, the connector reads an entire hot partition in a single task.
_KAFKA_DEFAULTS = {"includeHeaders": "true", "maxRecordsPerPartition": "1000000"}


def read_kafka(
    spark: SparkSession, options: Mapping[str, str], ranges: DataFrame
) -> DataFrame:
    """Batch-read the offset ``ranges`` returned by ``get_planned_ranges`` from the broker set in ``options``."""
    if ranges.isEmpty():
        return create_local_df(spark, [], MESSAGE_SCHEMA)
    return from_kafka(
        spark.read.load(
            format="kafka", **{**_KAFKA_DEFAULTS, **options, **range_options(ranges)}
        )
    )


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream the topics subscribed to in ``options``, starting from the earliest offsets by default."""
    reader_options = {**_KAFKA_DEFAULTS, "startingOffsets": "earliest", **options}
    return from_kafka(spark.readStream.load(format="kafka", **reader_options))


def range_options(ranges: DataFrame) -> dict[str, str]:
    """Build the Kafka source options to read exactly ``ranges``, which has one row per partition."""
    starts: dict[str, dict[int, int]] = {}
    ends: dict[str, dict[int, int]] = {}
    for row in ranges.orderBy("topic", "partition_id").collect():
        starts.setdefault(row.topic, {})[row.partition_id] = row.start_offset
        ends.setdefault(row.topic, {})[row.partition_id] = row.end_offset + 1
    assignment = {topic: list(partitions) for topic, partitions in starts.items()}
    return {
        "assign": json.dumps(assignment),
        "startingOffsets": json.dumps(starts),
        "endingOffsets": json.dumps(ends),
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka records, read with ``includeHeaders``, to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        convert_timezone(None, lit("UTC"), "timestamp").alias("msg_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("headers").cast(HEADERS_TYPE),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema expected by Spark's Kafka sink."""
    return messages_df.select(
        "topic",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        col("headers").cast("array<struct<key: string, value: binary>>"),
    )


def to_messages(
    df: DataFrame,
    topic: str,
    key: Column,
    value: Sequence[str] | Column,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Build one outgoing message per row.

    ``value`` is either a string column to send as is, or the names of columns to serialize as a JSON object.
    Non-null ``attributes`` become headers, in order.
    """
    payload = value if isinstance(value, Column) else to_json_object(*value)
    headers = [
        struct(lit(name), _utf8_bytes(attribute))
        for name, attribute in attributes.items()
    ]
    non_null_headers = F.filter(
        array(*headers).cast(HEADERS_TYPE),
        lambda header: header["header_value"].isNotNull(),
    )
    return df.select(
        lit(topic).alias("topic"),
        _utf8_bytes(key).alias("msg_key"),
        _utf8_bytes(payload).alias("msg_value"),
        non_null_headers.alias("headers"),
    )


def publish_to_folder(messages_df: DataFrame, folder: str, mode: str = "append") -> int:
    """Publish to an outbox folder instead of a broker and return the message count."""
    return write_dataset(messages_df, folder, mode=mode)


def publish_to_kafka(messages_df: DataFrame, options: Mapping[str, str]) -> int:
    """Publish to the broker set in ``options`` with at-least-once delivery and return the message count."""
    observation = Observation()
    to_kafka(messages_df).observe(observation, count("*").alias("messages")).write.save(
        format="kafka", **options
    )
    return observation.get["messages"]


class OffsetLedger:
    """Persistent store of the next offset to export for each topic and partition."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.table = VersionedTable(spark, path)
        self.initial = (
            create_local_df(spark, [], LEDGER_SCHEMA) if initial is None else initial
        )

    def positions(self) -> DataFrame:
        """Return the latest committed offsets, or the initial offsets (empty by default) before the first commit."""
        committed_df = self.table.read()
        return self.initial if committed_df is None else committed_df

    def next_run(self) -> int:
        """Return the next run number, which advances only when a run commits its offsets."""
        return self.table.latest_version() + 1

    def save(self, offsets_df: DataFrame, run_number: int) -> None:
        """Commit the offsets reached by the given run."""
        self.table.write(offsets_df, version=run_number)


def _utf8_bytes(value: Column) -> Column:
    return value.cast("string").cast("binary")
