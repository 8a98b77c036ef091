"""Tasks that exchange data with message brokers and remote services."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import column
from loadwright.functions.times import utc_now
from loadwright.operators.callbacks import BatchSender, push_batches
from loadwright.operators.frames import create_counts_df
from loadwright.operators.schemas import format_for_upload
from loadwright.sources import topics
from loadwright.sources.datasets import Source, read_configured_source
from loadwright.streaming.topic_export import export_topics
from loadwright.workspace import checkpoint


def publish_messages(
    spark: SparkSession,
    *,
    source: Source,
    topic: str,
    key: str,
    attributes: Mapping[str, str] | None = None,
    kafka: Mapping[str, str] | None = None,
    outbox: str | None = None,
) -> DataFrame:
    """Publish each row as a JSON message to either the broker configured in ``kafka`` or an ``outbox`` folder."""
    if bool(kafka) == bool(outbox):
        raise ConfigurationError("name either kafka options or an outbox folder")
    df = read_configured_source(spark, source)
    headers = {name: lit(value) for name, value in (attributes or {}).items()}
    messages = topics.to_messages(df, topic, column(key), df.columns, headers)
    count = (
        topics.publish_to_kafka(messages, kafka)
        if kafka
        else topics.publish_to_folder(messages, outbox)
    )
    return create_counts_df(spark, published=count)


def export_kafka_topics(
    spark: SparkSession,
    *,
    kafka: Mapping[str, str],
    registry: Source,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export new messages from the topics subscribed to in ``kafka`` as text files, and return the ledger's offsets."""
    messages = topics.stream_kafka(spark, kafka)
    ledger = topics.OffsetLedger(spark, f"{output}/ledger")
    export_topics(
        messages,
        read_configured_source(spark, registry),
        ledger,
        output,
        as_of or utc_now(),
    )
    return ledger.positions()


def push_rows(
    spark: SparkSession,
    *,
    source: Source,
    key: str,
    sender: BatchSender,
    as_text: bool = False,
    batch_size: int = 200,
    attempts: int = 3,
    max_concurrent: int | None = 4,
) -> DataFrame:
    """Send a source's rows in batches using ``sender``, and return the result of each batch.

    With ``as_text``, the rows are first formatted for bulk upload.
    """
    df = read_configured_source(spark, source)
    df = format_for_upload(df) if as_text else df
    return checkpoint(
        push_batches(
            df, key, batch_size, sender, attempts, max_concurrent=max_concurrent
        )
    )
