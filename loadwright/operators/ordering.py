"""Order-dependent operations that avoid sorting a whole table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from loadwright.functions.columns import column
from loadwright.operators.frames import create_local_df
from loadwright.operators.joins import lookup_side
from loadwright.operators.quantiles import approximate_quantiles
from loadwright.workspace import checkpoint

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_MIN_BLOCKS = 64


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number in the given order.

    Rows are range-partitioned and numbered within each partition, then offset by the row counts of the preceding
    partitions. The sorted data is checkpointed first, because recomputing it would sample different boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_position", _POSITION_BITS))
    # There is one range per shuffle partition, which bounds the size of both the collect and the broadcast.
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offset_rows = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_df(
        df.sparkSession, offset_rows, "_range bigint, _start bigint"
    )
    row_number = col("_start") + col("_position").bitwiseAND(2**_POSITION_BITS - 1)
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *map(column, df.columns), row_number.alias(name)
    )


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: str, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows in the given order, treating nulls as 0.

    As in ``with_row_number``, each range partition is summed separately, then offset by the preceding totals.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_position", _POSITION_BITS))

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    # There is one range per shuffle partition, which bounds both the unpartitioned window and the broadcast.
    totals = sorted_df.groupBy("_range").agg(F.sum(column(amount)).alias("_total"))
    offsets_df = totals.select(
        "_range", sum_preceding(col("_total"), Window.orderBy("_range")).alias("_start")
    )
    total = col("_start") + sum_preceding(
        column(amount), Window.partitionBy("_range").orderBy("_position")
    )
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *map(column, df.columns), total.alias(name)
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per non-null key. Unlike a window, this spreads a large group across many tasks."""
    numbered_df = with_row_number(df, [*keys, *order_by], name)
    group_offsets = lookup_side(
        numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    )
    row_number = col(name) - col("_first") + 1
    return numbered_df.join(group_offsets, list(keys)).select(
        *map(column, df.columns), row_number.alias(name)
    )


def repartition_by_boundaries(
    df: DataFrame, key: str, boundaries: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition by ``key`` using explicit boundaries, rather than sampling them like ``repartitionByRange``.

    ``boundaries`` holds the maximum ``key`` of every partition but the last, so ``num_partitions`` bounds the
    broadcast size.
    """
    # Wrap the key in a struct so that nulls are collected and compared like any other value.
    key_struct = struct(column(key))
    partition_id = col("_cuts_below")
    sorted_boundaries = lookup_side(
        boundaries.agg(sort_array(collect_list(key_struct)).alias("_cuts"))
    )
    assigned_df = df.crossJoin(sorted_boundaries).withColumn("_cuts_below", lit(0))
    # Use a binary search, because a range join would compare every row with every boundary.
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = partition_id + 2**bit
        exceeds_boundary = try_element_at("_cuts", candidate_id) < key_struct
        assigned_df = assigned_df.withColumn(
            "_cuts_below", when(exceeds_boundary, candidate_id).otherwise(partition_id)
        )
    return (
        assigned_df.drop("_cuts")
        .repartitionById(num_partitions, partition_id)
        .drop("_cuts_below")
    )


def build_range_bucketizer(df: DataFrame, order_by: str, name: str) -> Bucketizer:
    """Build a ``Bucketizer`` that adds ``name``, the index of each row's approximate quantile bucket of ``order_by``.

    Adding the bucket to a window's partition key splits even a hot key's history evenly, regardless of how the
    values in ``order_by`` are distributed.
    """
    num_buckets = max(_MIN_BLOCKS, df.sparkSession.sparkContext.defaultParallelism)
    values = {order_by: column(order_by).cast("double")}
    fractions = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (
        approximate_quantiles(df, values, fractions, 1 / num_buckets).first().quantiles
    )
    splits = [float("-inf"), *sorted(set(boundaries or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol=order_by, outputCol=name)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any aggregates in ``measures``.

    This uses an aggregation rather than a window, so each task shuffles only one candidate per key.
    """
    row = struct(*(column(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(row, struct(*order_by)).alias("_row"), *measures
    )
    measure_columns = latest_df.columns[len(keys) + 1 :]
    return latest_df.select(*keys, "_row.*", *measure_columns).select(
        *map(column, df.columns), *measure_columns
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def top_values(df: DataFrame, name: str, n: int = 5) -> DataFrame:
    """Return a column's ``n`` most frequent non-null values, with counts in ``rows``. Ties go to the smaller value."""
    value_counts = (
        df.where(column(name).isNotNull())
        .groupBy(column(name))
        .agg(count("*").alias("rows"))
    )
    return value_counts.orderBy(desc("rows"), column(name)).limit(n)


def concat_in_order(
    df: DataFrame, keys: Sequence[str], text: str, order_by: str, separator: str
) -> DataFrame:
    """Concatenate each key's non-null ``text`` values, sorted by the ``order_by`` column.

    The values are shuffled once, and a later join on the same keys can reuse that partitioning.
    """
    values = sort_array(collect_list(struct(order_by, text)))
    return (
        df.where(column(text).isNotNull())
        .groupBy(*keys)
        .agg(array_join(values[text], separator).alias(text))
    )
