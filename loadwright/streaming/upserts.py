"""Merge a change data capture (CDC) stream into a table, handling late, duplicate and out-of-order records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from loadwright.functions.columns import column, is_true
from loadwright.operators.change_log import ChangeLog
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.ordering import get_latest_per_key
from loadwright.session import run_concurrently
from loadwright.sources.versioned import VersionedTable
from loadwright.streaming.batches import BatchPartitionedDataset, run_available
from loadwright.workspace import checkpoint

_TOMBSTONE_COLUMNS = ("last_seq", "deleted")


def merge_change_stream(
    initial: DataFrame, changes: DataFrame, log: ChangeLog, folder: str
) -> DataFrame:
    """Merge each micro-batch into a table seeded with ``initial``, and return the active rows with their ``last_seq``.

    The record with the highest sequence number is applied for each key; any operation but a delete is an upsert.
    Deleted keys are stored as tombstones so that an older record cannot reinsert them.
    Each batch writes only the changed rows. Invalid records are quarantined with the reason in ``defect``.
    """
    spark = changes.sparkSession
    initial_snapshot = initial.withColumns(
        {"last_seq": lit(None).cast("bigint"), "deleted": lit(False)}
    )
    table = VersionedTable(spark, f"{folder}/table")
    table.write(initial_snapshot, version=1)
    validated_df = changes.withColumn("defect", log.defect())
    quarantine = BatchPartitionedDataset(
        spark, f"{folder}/set_aside", validated_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("defect").isNull()
        updates_df = _changed_rows(
            table.read(batch_id + 1), batch_df.where(is_valid), log
        )
        upsert_changes = partial(
            table.upsert, updates_df, [log.key], version=batch_id + 2
        )
        run_concurrently(
            spark,
            [
                upsert_changes,
                partial(quarantine.write, batch_df.where(~is_valid), batch_id),
            ],
        )

    run_available(validated_df, folder, process_batch)
    return table.read().where(~col("deleted")).drop("deleted")


def _changed_rows(table: DataFrame, records: DataFrame, log: ChangeLog) -> DataFrame:
    is_delete = log.known_operation() == "delete"
    changes = records.select(
        log.key,
        *log.columns,
        col(log.sequence).alias("last_seq"),
        is_delete.alias("deleted"),
    )
    latest_changes = checkpoint(get_latest_per_key(changes, [log.key], ["last_seq"]))
    matched_df = table.join(
        broadcast_if_small(latest_changes.select(log.key)), log.key, "left_semi"
    )
    change = col("_change")

    def merge_column(name: str) -> Column:
        value = change[name] if name in changes.columns else column(name)
        return value if name in _TOMBSTONE_COLUMNS else when(~change["deleted"], value)

    joined_df = latest_changes.select(log.key, struct("*").alias("_change")).join(
        matched_df, log.key, "left"
    )
    newer_changes = joined_df.where(~is_true(change["last_seq"] <= col("last_seq")))
    merged_cols = {
        name: merge_column(name) for name in table.columns if name != log.key
    }
    return newer_changes.withColumns(merged_cols).select(*table.columns)
