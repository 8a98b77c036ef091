"""Track feed readiness from a stream of file arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from loadwright.functions.columns import sum_or_zero
from loadwright.operators import merge
from loadwright.operators.frames import create_local_df
from loadwright.sources.versioned import VersionedTable
from loadwright.streaming.batches import run_available
from loadwright.workspace import checkpoint


def track_readiness(
    files: DataFrame, feed: Column, is_valid: Column, folder: str, min_files: int = 1
) -> DataFrame:
    """Maintain a table with one row per ``feed``, marked ``ready`` once it has at least ``min_files`` valid files.

    The running counts are held in streaming state, which takes only a few values per feed. No watermark is set
    because late files must always be counted. ``first_valid_at`` is the earliest modification time of a valid file.
    """
    valid_count = count_if(is_valid)
    feed_stats = files.groupBy(feed.alias("feed")).agg(
        count("*").alias("files_seen"),
        valid_count.alias("valid_files"),
        sum_or_zero(when(is_valid, col("size_bytes"))).alias("valid_bytes"),
        (valid_count >= min_files).alias("ready"),
        F.min(when(is_valid, col("modified_at"))).alias("first_valid_at"),
    )
    table = VersionedTable(files.sparkSession, f"{folder}/readiness")

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits its state, so materialize it exactly once, even on a replay.
        updates_df = checkpoint(updates_df)
        previous_df = table.read(batch_id)
        table.write(
            (
                updates_df
                if previous_df is None
                else merge.upsert(previous_df, updates_df, ["feed"])
            ),
            batch_id + 1,
        )

    run_available(feed_stats, folder, upsert_batch, output_mode="update")
    readiness_df = table.read()
    return (
        create_local_df(files.sparkSession, [], feed_stats.schema)
        if readiness_df is None
        else readiness_df
    )
