"""Inspect topic offsets and message schemas."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import CheckFailed
from loadwright.operators.offsets import get_partition_metadata
from loadwright.operators.topic_schemas import (
    identify_schemas,
    probe_schemas,
    compute_schema_distribution,
    with_schema_status,
)
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint


def topic_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Report each partition's low and high watermarks and message counts, with totals per topic."""
    return get_partition_metadata(read_table(spark, tables, "topic_messages"))


def topic_schema_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each message's schema ID from its payload or headers and join the schema registry metadata."""
    registry = read_table(spark, tables, "schema_registry").drop("schema_text")
    return identify_schemas(read_table(spark, tables, "topic_messages"), registry)


def topic_schema_distribution(
    spark: SparkSession,
    tables: str,
    *,
    per_partition: bool = False,
    allow_multiple: bool = True,
) -> DataFrame:
    """Compute each topic's schema distribution. If ``allow_multiple`` is false, raise when a topic mixes schemas."""
    distribution = compute_schema_distribution(
        read_table(spark, tables, "topic_messages"), per_partition
    )
    if allow_multiple:
        return distribution
    distribution = checkpoint(distribution)
    if violation := distribution.where("multiple_schemas").orderBy("topic").first():
        raise CheckFailed(f"topic {violation.topic} mixes schemas")
    return distribution


def topic_schema_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Count each topic's messages with current, outdated and unknown schemas to find producers that need an upgrade."""
    distribution = compute_schema_distribution(
        read_table(spark, tables, "topic_messages")
    ).select("topic", "schema_id", "messages")
    return with_schema_status(
        distribution, read_table(spark, tables, "schema_registry")
    )


def topic_schema_sample_check(
    spark: SparkSession, tables: str, *, probes: int = 50
) -> DataFrame:
    """Probe each partition at evenly stepped offsets to see whether it mixes schemas."""
    return probe_schemas(read_table(spark, tables, "topic_messages"), probes)
