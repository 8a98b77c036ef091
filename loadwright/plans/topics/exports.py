"""Incremental topic exports that resume from the offsets in the offset ledger.

The ``offset_ledger`` input table provides the initial offsets. Each job commits its own offsets to ``ledger`` under
its output folder, so rerunning with the same folder resumes from the last commit.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from loadwright.functions.messages import format_header_record
from loadwright.functions.paths import sanitise_folder_name
from loadwright.operators import offsets
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.offsets import PARTITION
from loadwright.plans import AS_OF
from loadwright.sources.datasets import store
from loadwright.sources.tables import read_table, read_table_if_present, stream_table
from loadwright.sources.topics import MESSAGE_SCHEMA, OffsetLedger
from loadwright.streaming.topic_export import export_topics, read_export
from loadwright.workspace import checkpoint, resolve_output_folder


def topic_export_to_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    max_offsets: int | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export pending messages to bzip2 text files, decoding those with a registered schema, and read all files back.

    ``max_offsets`` limits the number of offsets read per partition in each run.
    """
    output = resolve_output_folder(spark, output, "topic_export_to_files")
    watermarks = offsets.get_partition_watermarks(
        read_table(spark, tables, "topic_messages", MESSAGE_SCHEMA)
    )
    messages = stream_table(
        spark, tables, "topic_messages", MESSAGE_SCHEMA, files_per_batch
    )
    registry = read_table(spark, tables, "schema_registry")
    ledger = _open_ledger(spark, tables, output)
    export_topics(messages, registry, ledger, output, as_of, max_offsets, watermarks)
    return read_export(spark, output, ledger)


def topic_bounded_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    max_offsets: int = 1000,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export up to ``max_offsets`` offsets per partition to ``messages``, then advance the ledger.

    Return each partition's offset range, message count and updated ledger row.
    """
    output = resolve_output_folder(spark, output, "topic_bounded_run")
    messages = read_table(spark, tables, "topic_messages")
    ledger = _open_ledger(spark, tables, output)
    run_id = ledger.next_run()
    plan = checkpoint(
        offsets.plan_read(
            offsets.get_partition_watermarks(messages),
            ledger.positions(),
            as_of,
            max_offsets,
        )
    )
    ranges = offsets.get_planned_ranges(plan)
    exported = _export_messages(messages, ranges, f"{output}/messages/run={run_id}")
    if not ranges.isEmpty():
        ledger.save(offsets.advance_ledger(plan), run_id)

    counts = exported.groupBy(*PARTITION).agg(count("*").alias("messages"))
    message_count = coalesce("messages", lit(0)).alias("messages")
    return plan.join(counts, PARTITION, "left").select(
        *PARTITION,
        "start_offset",
        "end_offset",
        message_count,
        "next_offset",
        "status",
        "added",
    )


def topic_catch_up_runs(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    max_offsets: int = 1000,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export the full backlog to ``messages`` and return its breakdown into bounded runs, each with a header record.

    Offsets are committed last, so the ledger never advances past an unwritten message.
    """
    output = resolve_output_folder(spark, output, "topic_catch_up_runs")
    messages = read_table(spark, tables, "topic_messages")
    ledger = _open_ledger(spark, tables, output)
    plan = checkpoint(
        offsets.plan_read(
            offsets.get_partition_watermarks(messages), ledger.positions(), as_of
        )
    )
    run_id = ledger.next_run()
    ranges = offsets.get_planned_ranges(plan)
    exported = _export_messages(messages, ranges, f"{output}/messages/run={run_id}")
    runs = offsets.plan_bounded_runs(exported, broadcast_if_small(ranges), max_offsets)
    header = format_header_record(
        *map(col, [*PARTITION, "start_offset", "end_offset"]), as_of
    )
    batches = store(runs.withColumn("header", header), f"{output}/batches/run={run_id}")
    ledger.save(offsets.advance_ledger(plan), run_id)
    return batches


def _export_messages(messages: DataFrame, ranges: DataFrame, path: str) -> DataFrame:
    """Deduplicate the messages in ``ranges``, write one folder per topic partition, and read them back."""
    in_range = offsets.in_ranges(
        messages.where(offsets.build_pushdown_filter(ranges)),
        broadcast_if_small(ranges),
    )
    deduplicated = offsets.deduplicate_by_span(in_range).select(
        *messages.columns, sanitise_folder_name(col("topic")).alias("topic_folder")
    )
    return store(deduplicated, path, split_by=["topic_folder", "partition_id"])


def _open_ledger(spark: SparkSession, tables: str, output: str) -> OffsetLedger:
    return OffsetLedger(
        spark, f"{output}/ledger", read_table_if_present(spark, tables, "offset_ledger")
    )
