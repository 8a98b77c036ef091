"""Export topics to pipe-delimited text files, starting from the offsets in a ledger.

Each file contains one span of offsets from a single partition, sorted by offset. The first line is a ``HEADER``
record; the remaining lines are ``offset|kind|record``, with line breaks in the record escaped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, split, when

from loadwright.errors import ConfigurationError
from loadwright.functions.messages import SEPARATOR, format_header_record
from loadwright.functions.paths import sanitise_folder_name
from loadwright.functions.text import escape_line_breaks, unescape_line_breaks
from loadwright.operators.frames import create_local_df
from loadwright.operators.joins import broadcast_if_small, lookup_side
from loadwright.operators.offsets import (
    from_positions,
    in_ranges,
    advance_ledger,
    deduplicate_by_span,
    plan_read,
    get_planned_ranges,
    build_pushdown_filter,
)
from loadwright.operators.topic_schemas import format_export_lines
from loadwright.session import run_concurrently
from loadwright.sources import filesystem
from loadwright.sources.topics import OffsetLedger
from loadwright.sources.versioned import VersionedTable
from loadwright.streaming.batches import ProcessedOffsetTracker, run_available

_FILE_SCHEMA = "value string, run bigint, batch_id bigint, topic_folder string, partition_id bigint, span bigint"


def export_topics(
    messages: DataFrame,
    registry: DataFrame,
    ledger: OffsetLedger,
    folder: str,
    as_of: datetime,
    max_offsets: int | None = None,
    watermark_offsets: DataFrame | None = None,
) -> None:
    """Export the ``messages`` stream starting from the ledger's offsets, then advance the ledger.

    Runs without a limit share a streaming checkpoint, so each reads only what arrived since the previous run.
    A run with ``max_offsets`` leaves a backlog that the shared checkpoint must not skip. It instead plans offset
    ranges from the partitions' ``watermark_offsets``, saves the plan and pushes the bounds down to the scan.

    After an interruption, the next call resumes the unfinished run as originally planned, ignoring its own limit.
    """
    if max_offsets is not None and watermark_offsets is None:
        raise ConfigurationError("a run with a limit needs the marks of the partitions")
    spark = messages.sparkSession
    run_id = ledger.next_run()
    run_folder = f"{folder}/runs/{run_id}"
    start_offsets = ledger.positions()
    plan_table = VersionedTable(spark, f"{run_folder}/plan")
    offset_tracker = ProcessedOffsetTracker(spark, f"{run_folder}/seen")
    if not filesystem.exists(spark, f"{run_folder}/begun"):
        if max_offsets is not None:
            plan_table.write(
                plan_read(watermark_offsets, start_offsets, as_of, max_offsets)
            )
        filesystem.write_text(spark, f"{run_folder}/begun", as_of.isoformat())
    plan = plan_table.read()
    offset_bounds = broadcast_if_small(
        start_offsets if plan is None else get_planned_ranges(plan)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_range_df = (from_positions if plan is None else in_ranges)(
            batch_df, offset_bounds
        ).select(*batch_df.columns)
        lines = format_export_lines(
            offset_tracker.without_earlier(in_range_df, batch_id), registry
        )
        path = f"{folder}/files/run={run_id}/batch_id={batch_id}"
        run_concurrently(
            spark,
            [
                lambda: _write_export_files(lines, path, as_of),
                lambda: offset_tracker.remember(in_range_df, batch_id),
            ],
        )

    if plan is None:
        run_available(messages, folder, process_batch)
    else:
        run_available(
            messages.where(build_pushdown_filter(get_planned_ranges(plan))),
            run_folder,
            process_batch,
        )
    ledger.save(
        advance_ledger(
            plan_read(offset_tracker.marks(), start_offsets, as_of)
            if plan is None
            else plan
        ),
        run_id,
    )


def read_export(spark: SparkSession, folder: str, ledger: OffsetLedger) -> DataFrame:
    """Return the ``topic``, ``partition_id``, ``msg_offset``, ``kind`` and ``line`` of every exported message."""
    path = f"{folder}/files"
    if filesystem.has_files(spark, path, ".bz2"):
        lines = spark.read.schema(_FILE_SCHEMA).text(path)
    else:
        lines = create_local_df(spark, [], _FILE_SCHEMA)
    # Folder names are sanitised, so look up the original topic names in the ledger, which lists every topic so far.
    topic_lookup = lookup_side(
        _with_topic_folder(ledger.positions().select("topic").distinct())
    )
    parts = split("value", r"\|", 3)
    return (
        lines.where(~col("value").startswith("HEADER"))
        .join(topic_lookup, "topic_folder")
        .select(
            "topic",
            "partition_id",
            parts[0].cast("bigint").alias("msg_offset"),
            parts[1].alias("kind"),
            unescape_line_breaks(parts[2]).alias("line"),
        )
    )


def _with_topic_folder(df: DataFrame) -> DataFrame:
    return df.withColumn("topic_folder", sanitise_folder_name(col("topic")))


def _write_export_files(lines: DataFrame, path: str, as_of: datetime) -> None:
    partition_cols = ["topic_folder", "partition_id", "span"]
    offset = col("msg_offset")
    file_window = Window.partitionBy(*partition_cols).orderBy(offset)
    file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduplicated_df = deduplicate_by_span(
        _with_topic_folder(lines), partition_cols[:-1]
    )
    deduplicated_df = deduplicated_df.withColumns(
        {
            "first": F.min(offset).over(file_window),
            "last": F.max(offset).over(file_window),
        }
    )
    header = format_header_record(
        col("topic"), col("partition_id"), col("first"), col("last"), as_of
    )
    record = concat_ws(SEPARATOR, offset, "kind", "line")
    text = concat_ws(
        "\n",
        when(offset == col("first"), escape_line_breaks(header)),
        escape_line_breaks(record),
    )
    sorted_df = deduplicated_df.sortWithinPartitions(*partition_cols, offset).select(
        *partition_cols, text.alias("value")
    )
    filesystem.set_aside(lines.sparkSession, path)
    sorted_df.write.partitionBy(*partition_cols).text(path, compression="bzip2")
