"""Apply an ordered change log of inserts, updates, upserts and deletes to a table with a unique key.

The result is equivalent to applying the records sequentially, but is computed in parallel. Whether or not the
operation succeeds, a key exists after an insert or upsert and is absent after a delete; an update does not affect
its existence. Whether a key exists before a record is therefore determined by the latest preceding insert, upsert or
delete, falling back to the original table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    last,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from loadwright.functions.columns import column, is_true
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.ordering import build_range_bucketizer, get_latest_per_key
from loadwright.workspace import checkpoint

OPERATIONS = ("insert", "update", "upsert", "delete")
SUCCESSFUL_RESULTS = ("created", "updated", "deleted")


@dataclass(frozen=True)
class ChangeLog:
    """The column mapping of a change log: its key, sequence and operation columns, and the value columns it sets.

    Records with the same ``sequence`` are duplicate deliveries of the same record.
    """

    key: str
    sequence: str
    operation: str
    columns: Sequence[str]

    def known_operation(self) -> Column:
        """Return the record's operation in lower case, or null if it is not in ``OPERATIONS``."""
        operation = lower(self.operation)
        return when(operation.isin(*OPERATIONS), operation)

    def defect(self) -> Column:
        """Return the validation error (``bad_operation`` or ``missing_id``), or null for a valid record."""
        return when(self.known_operation().isNull(), "bad_operation").when(
            column(self.key).isNull(), "missing_id"
        )

    def results(self, table: DataFrame, records: DataFrame) -> DataFrame:
        """Deduplicate the records and add their ``result`` and ``success``.

        A result is a validation error, ``already_exists``, ``not_found``, ``created``, ``updated`` or ``deleted``.
        The log is split into blocks by sequence range, so no window partition holds more than one block of a hot key.
        """
        log_columns = [self.sequence, self.operation, self.key, *self.columns]
        log = build_range_bucketizer(records, self.sequence, "_block").transform(
            records.select(*log_columns)
        )
        operation = self.known_operation()
        log = log.withColumn(
            "_leaves", when(operation != "update", operation != "delete")
        )

        # A seed row with a null sequence sorts first in its block and records whether the key exists at block start.
        seeded_log = log.distinct().unionByName(
            self._block_openings(table, log), allowMissingColumns=True
        )
        key_exists = _previous_non_null(
            "_leaves", Window.partitionBy(self.key, "_block").orderBy(self.sequence)
        )
        log_with_state = seeded_log.withColumn("_present", key_exists).where(
            col(self.sequence).isNotNull()
        )
        operation_result = (
            when(col("_present") & (operation == "insert"), "already_exists")
            .when(
                col("_present"),
                when(operation == "delete", "deleted").otherwise("updated"),
            )
            .when(operation.isin("insert", "upsert"), "created")
            .otherwise("not_found")
        )
        results = log_with_state.select(
            *log_columns, coalesce(self.defect(), operation_result).alias("result")
        )
        return results.withColumn("success", col("result").isin(*SUCCESSFUL_RESULTS))

    def apply(self, table: DataFrame, results: DataFrame) -> DataFrame:
        """Merge the successful ``results`` into the table, adding each row's latest applied sequence as ``last_seq``.

        Columns that the log does not set are preserved in updated rows and null in created rows, even if the key
        was deleted and then recreated.
        """
        successful_changes = results.where("success").select(
            self.key, self.sequence, "result", *self.columns
        )
        is_new = bool_or(col("result") == "created").alias("_is_new")
        latest_changes = checkpoint(
            get_latest_per_key(successful_changes, [self.key], [self.sequence], is_new)
        )

        change = col("_last")
        changes = broadcast_if_small(latest_changes).select(
            self.key, struct(*latest_changes.columns).alias("_last")
        )
        new_values = {
            name: when(change.isNull(), column(name)).otherwise(change[name])
            for name in self.columns
        }
        existing_rows = (
            table.join(changes, self.key, "left")
            .where(~is_true(change["_is_new"] | (change["result"] == "deleted")))
            .withColumns(new_values)
            .select(*table.columns, change[self.sequence].alias("last_seq"))
        )
        created_rows = latest_changes.where(
            col("_is_new") & (col("result") != "deleted")
        )
        created_rows = created_rows.select(
            self.key, *self.columns, col(self.sequence).alias("last_seq")
        )
        return existing_rows.unionByName(created_rows, allowMissingColumns=True)

    def _block_openings(self, table: DataFrame, log: DataFrame) -> DataFrame:
        state_sequence = when(col("_leaves").isNotNull(), col(self.sequence))
        blocks = log.where(column(self.key).isNotNull()).groupBy(self.key, "_block")
        blocks = blocks.agg(max_by("_leaves", state_sequence).alias("_leaves"))
        existing_keys = table.select(self.key, lit(True).alias("_in_table"))
        block_window = Window.partitionBy(self.key).orderBy("_block")
        exists_at_start = coalesce(
            _previous_non_null("_leaves", block_window), "_in_table", lit(False)
        )
        return blocks.join(existing_keys, self.key, "left").select(
            self.key, "_block", exists_at_start.alias("_leaves")
        )


def _previous_non_null(column_name: str, window: Window) -> Column:
    return last(column_name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
