"""Fan out a stream to multiple destinations, tolerating individual destination failures."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, create_map, explode, lit
from pyspark.sql.types import StructType

from loadwright.errors import DeliveryError, describe_error
from loadwright.session import run_concurrently
from loadwright.sources.datasets import write_dataset
from loadwright.streaming.batches import (
    BatchPartitionedDataset,
    BatchHandler,
    run_available,
)

logger = logging.getLogger(__name__)


class FolderDestination:
    """A destination that writes each batch to files, such as Parquet or JSON Lines."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, file_format: str
    ):
        self.batches = BatchPartitionedDataset(spark, path, schema)
        self.file_format = file_format

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch, replacing any previous output for its ID."""
        write_dataset(
            batch, self.batches.folder(batch_id), self.file_format, mode="replace"
        )

    def read(self) -> DataFrame:
        """Read all delivered rows."""
        return self.batches.read(file_format=self.file_format)


def fan_out(
    stream_df: DataFrame,
    destinations: Mapping[str, BatchHandler],
    folder: str,
    count_by: Sequence[str] = (),
) -> DataFrame:
    """Send each batch to all destinations concurrently and return a summary of failed deliveries.

    A destination that raises an error misses that batch; the result holds its ``failed`` row count, grouped by
    ``count_by``, and the ``error``. The batch itself fails only if every destination fails, and is then retried on
    the next call. Destinations receive the batch ID so they can detect replays.
    """
    spark = stream_df.sparkSession
    schema = StructType([stream_df.schema[name] for name in count_by])
    schema = (
        schema.add("failed", "long").add("destination", "string").add("error", "string")
    )
    failures = BatchPartitionedDataset(spark, f"{folder}/failures", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            tasks = [
                partial(_try_send_batch, name, send, batch, batch_id)
                for name, send in destinations.items()
            ]
            errors = {
                name: error
                for name, error in zip(destinations, run_concurrently(spark, tasks))
                if error
            }
            if len(errors) == len(destinations):
                raise DeliveryError(f"no destination took batch {batch_id}: {errors}")
            error_map = create_map(*map(lit, chain(*errors.items()))).cast(
                "map<string, string>"
            )
            counts_df = batch.groupBy(*count_by).agg(count("*").alias("failed"))
            failures.write(
                counts_df.select("*", explode(error_map).alias("destination", "error")),
                batch_id,
            )
        finally:
            batch.unpersist()

    run_available(stream_df, folder, process_batch)
    return failures.read()


def _try_send_batch(
    name: str, send: BatchHandler, batch: DataFrame, batch_id: int
) -> str | None:
    try:
        send(batch, batch_id)
    except Exception as error:
        logger.warning(
            "destination %s did not take batch %d: %s",
            name,
            batch_id,
            describe_error(error),
        )
        return describe_error(error)
    return None
