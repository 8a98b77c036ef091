"""Offset tracking for topic partitions: watermarks, read planning and offset ledger updates.

Messages may be delivered more than once, and partitions may be heavily skewed. Distinct messages are therefore
counted using bitmaps of 64 offsets, which each task aggregates before the shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    ntile,
    shiftright,
    try_add,
    when,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import any_of
from loadwright.functions.times import timestamp_literal
from loadwright.operators.joins import lookup_side, semi_join

PARTITION = ["topic", "partition_id"]
MESSAGE_ID_COLUMNS = [*PARTITION, "msg_offset"]

# Large partitions are split into spans of this many offsets, so that separate tasks can sort and write them.
OFFSETS_PER_SPAN = 100_000

_MAX_BOUNDS_PER_TOPIC = 16


def build_offset_bitmaps(messages: DataFrame, *keys: str) -> DataFrame:
    """Encode offsets as bitmaps, grouped by partition and ``keys``. Each row has a ``word`` index and its ``bits``."""
    return messages.groupBy(*PARTITION, *keys, _bitmap_word_index().alias("word")).agg(
        bit_or(_bitmap_bit_mask()).alias("bits"),
        F.min("msg_offset").alias("low"),
        F.max("msg_offset").alias("last"),
    )


def count_distinct_messages() -> Column:
    """Return an aggregate expression that counts distinct messages in the output of ``build_offset_bitmaps``."""
    return F.sum(bit_count("bits"))


def exclude_offsets(messages: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Drop messages whose offset is set in ``bitmaps``.

    Even with a long history, only the bitmap words that overlap ``messages`` are shuffled.
    """
    join_keys = [*PARTITION, "word"]
    indexed_df = messages.withColumn("word", _bitmap_word_index())
    seen_bitmaps = (
        semi_join(bitmaps, indexed_df, join_keys)
        .groupBy(*join_keys)
        .agg(bit_or("bits").alias("bits"))
    )
    joined_df = indexed_df.join(lookup_side(seen_bitmaps), join_keys, "left")
    return joined_df.where(
        coalesce("bits", lit(0)).bitwiseAND(_bitmap_bit_mask()) == 0
    ).select(*messages.columns)


def get_partition_watermarks(messages: DataFrame) -> DataFrame:
    """Return each partition's minimum offset as ``low`` and maximum offset as ``last``."""
    return messages.groupBy(*PARTITION).agg(
        F.min("msg_offset").alias("low"), F.max("msg_offset").alias("last")
    )


def get_partition_metadata(messages: DataFrame) -> DataFrame:
    """Return each partition's watermarks, offset range size and distinct message count, with totals per topic."""
    partitions = (
        build_offset_bitmaps(messages)
        .groupBy(*PARTITION)
        .agg(
            F.min("low").alias("low_mark"),
            (F.max("last") + 1).alias("high_mark"),
            (F.max("last") + 1 - F.min("low")).alias("message_count"),
            count_distinct_messages().alias("stored_messages"),
        )
    )
    window = Window.partitionBy("topic")
    return partitions.withColumns(
        {
            "partition_count": count("*").over(window),
            "topic_message_count": F.sum("message_count").over(window),
        }
    )


def plan_read(
    watermarks: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    max_offsets: int | None = None,
) -> DataFrame:
    """Plan one run's offset range and resulting ledger row for each partition in ``watermarks`` or the ledger.

    A range starts at the greater of the ledger position and the low watermark, and ends at the last message or after
    ``max_offsets``. If there is nothing to read, ``start_offset`` and ``end_offset`` are null and the ledger row is
    unchanged. ``added`` flags partitions that were not yet in the ledger.
    """
    if max_offsets is not None and max_offsets < 1:
        raise ConfigurationError("a run must be allowed at least one offset")
    position = coalesce("next_offset", lit(0))
    start = greatest("low", position)
    end = (
        col("last")
        if max_offsets is None
        else least("last", try_add(start, lit(max_offsets - 1)))
    )
    has_unread = start <= col("last")
    return watermarks.join(ledger, PARTITION, "full").select(
        *PARTITION,
        when(has_unread, start).alias("start_offset"),
        when(has_unread, end).alias("end_offset"),
        when(has_unread, end + 1).otherwise(position).alias("next_offset"),
        when(has_unread, "processed")
        .otherwise(coalesce("status", lit("new")))
        .alias("status"),
        when(has_unread, timestamp_literal(as_of))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        ledger["next_offset"].isNull().alias("added"),
    )


def advance_ledger(plan: DataFrame) -> DataFrame:
    """Return the updated ledger after the ranges in ``plan`` have been read."""
    return plan.select(*PARTITION, "next_offset", "status", "updated_at")


def get_planned_ranges(plan: DataFrame) -> DataFrame:
    """Return the non-empty offset ranges in ``plan``."""
    return plan.where(col("start_offset").isNotNull()).select(
        *PARTITION, "start_offset", "end_offset"
    )


def from_positions(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ledger position. Partitions without one are returned in full."""
    joined_df = messages.join(
        ledger.select(*PARTITION, "next_offset"), PARTITION, "left"
    )
    return joined_df.where(
        col("msg_offset") >= coalesce("next_offset", "msg_offset")
    ).drop("next_offset")


def build_pushdown_filter(ranges: DataFrame) -> Column:
    """Build a predicate that covers every message in ``ranges``, using literal bounds so that scans can skip files.

    For topics with many partitions, adjacent partitions share their bounds to keep the predicate short.
    """
    bucket_id = ntile(_MAX_BOUNDS_PER_TOPIC).over(
        Window.partitionBy("topic").orderBy("partition_id")
    )
    agg_exprs = (
        F.min("partition_id"),
        F.max("partition_id"),
        F.min("start_offset"),
        F.max("end_offset"),
    )
    predicates = defaultdict(list)
    for topic, _, *bounds in (
        ranges.withColumn("part", bucket_id)
        .groupBy("topic", "part")
        .agg(*agg_exprs)
        .collect()
    ):
        predicates[topic].append(
            "partition_id BETWEEN {} AND {} AND msg_offset BETWEEN {} AND {}".format(
                *bounds
            )
        )
    return any_of(
        (col("topic") == topic) & expr(" OR ".join(clauses))
        for topic, clauses in predicates.items()
    )


def deduplicate_by_span(
    messages: DataFrame, partition_columns: Sequence[str] = PARTITION
) -> DataFrame:
    """Deduplicate messages by offset and add their ``span``. A single shuffle both deduplicates and groups by span."""
    spans = messages.withColumn("span", expr(f"msg_offset div {OFFSETS_PER_SPAN}"))
    previous = lag("msg_offset").over(
        Window.partitionBy(*partition_columns, "span").orderBy("msg_offset")
    )
    return (
        spans.withColumn("_repeat", col("msg_offset").eqNullSafe(previous))
        .where("NOT _repeat")
        .drop("_repeat")
    )


def in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter messages to their partition's offset range, adding its ``start_offset`` and ``end_offset``."""
    is_in_range = col("msg_offset").between(col("start_offset"), col("end_offset"))
    return messages.join(ranges, PARTITION).where(is_in_range)


def plan_bounded_runs(
    messages: DataFrame, ranges: DataFrame, max_offsets: int
) -> DataFrame:
    """Split ``ranges`` into runs of at most ``max_offsets``, omitting runs with no messages.

    A message's run is derived from its offset relative to the start of the range, so all runs are planned in a
    single pass, regardless of consumer lag.
    """
    run_index = expr(f"(msg_offset - start_offset) div {max_offsets:d}")
    start = col("start_offset") + run_index * max_offsets
    run_columns = {
        "run_no": run_index + 1,
        "start_offset": start,
        "end_offset": least("end_offset", try_add(start, lit(max_offsets - 1))),
    }
    bitmaps = build_offset_bitmaps(
        in_ranges(messages, ranges).withColumns(run_columns), *run_columns
    )
    return bitmaps.groupBy(*PARTITION, *run_columns).agg(
        count_distinct_messages().alias("messages")
    )


def _bitmap_word_index() -> Column:
    return shiftright("msg_offset", 6)


def _bitmap_bit_mask() -> Column:
    return expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))")
