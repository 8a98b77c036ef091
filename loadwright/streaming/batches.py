"""Micro-batch stream processing with idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.operators.frames import to_struct_type, create_local_df
from loadwright.operators.offsets import (
    PARTITION,
    build_offset_bitmaps,
    exclude_offsets,
)
from loadwright.sources.datasets import store
from loadwright.sources.partitions import partition_folders

BatchHandler = Callable[[DataFrame, int], None]

_BITMAP_SCHEMA = "topic string, partition_id bigint, word bigint, bits bigint, low bigint, last bigint"


def run_available(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch. The checkpoint advances only after it returns."""
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{folder}/position").awaitTermination()


class BatchPartitionedDataset:
    """A dataset partitioned by micro-batch ID, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)

    def folder(self, batch_id: int) -> str:
        """Return the partition path for a batch."""
        return f"{self.path}/batch_id={batch_id}"

    def write(
        self, df: DataFrame, batch_id: int, partition_column: str | None = None
    ) -> DataFrame:
        """Write a batch as Parquet and read it back."""
        return store(
            df.select(*self.schema.names), self.folder(batch_id), partition_column
        )

    def has_batches(self, before: int | None = None) -> bool:
        """Return whether any batch is stored, considering only IDs below ``before`` if given."""
        batch_folders = partition_folders(self.spark, self.path, "batch_id")
        return any(
            before is None or int(batch_id) < before for batch_id in batch_folders
        )

    def read(
        self, before: int | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all batches, or only those with IDs below ``before`` if given."""
        if not self.has_batches(before):
            return create_local_df(self.spark, [], self.schema)
        schema = StructType(list(self.schema)).add("batch_id", "long")
        df = self.spark.read.load(self.path, file_format, schema)
        return (df if before is None else df.where(col("batch_id") < before)).select(
            *self.schema.names
        )


class ProcessedOffsetTracker:
    """Tracks the messages processed by earlier batches in bitmaps, using one bit per offset.

    No watermark can bound how late a message is redelivered, so ``dropDuplicates`` on the stream would keep a
    state row for every message indefinitely, and would shuffle all duplicates of a message to a single task.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.bitmaps = BatchPartitionedDataset(spark, path, _BITMAP_SCHEMA)

    def new_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate messages within the batch and against earlier batches."""
        return self.without_earlier(batch_df, batch_id).distinct()

    def without_earlier(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop messages processed by earlier batches, keeping duplicates within this batch."""
        has_earlier_batches = self.bitmaps.has_batches(before=batch_id)
        return (
            exclude_offsets(batch_df, self.bitmaps.read(before=batch_id))
            if has_earlier_batches
            else batch_df
        )

    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch's offsets as processed so later batches can skip them."""
        self.bitmaps.write(build_offset_bitmaps(batch_df), batch_id)

    def marks(self) -> DataFrame:
        """Return the minimum (``low``) and maximum (``last``) processed offset for each partition."""
        return (
            self.bitmaps.read()
            .groupBy(*PARTITION)
            .agg(F.min("low").alias("low"), F.max("last").alias("last"))
        )
