"""Consume a work queue with a user-supplied message processor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from loadwright.operators.callbacks import MessageProcessor, process_each
from loadwright.operators.offsets import MESSAGE_ID_COLUMNS
from loadwright.session import run_concurrently
from loadwright.streaming.batches import (
    BatchPartitionedDataset,
    ProcessedOffsetTracker,
    run_available,
)


def consume_queue(
    messages: DataFrame,
    processor: MessageProcessor,
    result_schema: StructType | str,
    folder: str,
) -> DataFrame:
    """Deduplicate messages, apply ``processor`` to each value and return the accumulated results.

    If the processor raises, the result has ``ok`` set to false and records the ``failed_value`` and ``error``.
    Messages are acknowledged by committing their offsets, only after their results are written.
    """
    spark = messages.sparkSession

    def apply_processor(df: DataFrame) -> DataFrame:
        succeeded = col("error").isNull()
        results = process_each(df, "msg_value", processor, result_schema)
        return results.withColumns(
            {"ok": succeeded, "failed_value": when(~succeeded, col("msg_value"))}
        ).drop("msg_value")

    payloads = messages.select(*MESSAGE_ID_COLUMNS, "msg_value")
    results = BatchPartitionedDataset(
        spark, f"{folder}/results", apply_processor(payloads).schema
    )
    offset_tracker = ProcessedOffsetTracker(spark, f"{folder}/seen")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_results = apply_processor(offset_tracker.new_in(batch_df, batch_id))
        run_concurrently(
            spark,
            [
                lambda: results.write(batch_results, batch_id),
                lambda: offset_tracker.remember(batch_df, batch_id),
            ],
        )

    run_available(payloads, folder, process_batch)
    return results.read()
