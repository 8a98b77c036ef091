"""Joins that handle skewed keys.

A join side is broadcast only after its size has been measured. Above the limit, both sides are shuffled using a
plan that lets adaptive query execution (AQE) split the skewed partition across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from loadwright.functions.columns import all_of, column, sum_or_zero
from loadwright.workspace import checkpoint

BROADCAST_LIMIT_SETTING = "spark.loadwright.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20

# Per-value overhead in a broadcast table, excluding any string or binary payload.
_BYTES_PER_VALUE = 16


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate a stored table's size from its rows, and add a broadcast hint if it is within the limit.

    File size is not a reliable estimate, because Parquet can compress repetitive rows by a factor of 1000.
    """
    return with_join_hint(table, table.agg(total_bytes(table)).collect()[0][0])


def lookup_side(summary: DataFrame) -> DataFrame:
    """Checkpoint an aggregate, measure its size, and add a broadcast hint if it is within the limit.

    Use this before joining an aggregate back to a large DataFrame. Spark cannot know an aggregate's size, so it
    would always shuffle the large side, and it does not split skewed partitions of a join that directly follows
    an aggregation.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        summary.observe(observation, total_bytes(summary).alias("bytes"))
    )
    return with_join_hint(checkpointed_df, observation.get["bytes"])


def join_lookups(facts: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join ``facts`` to each table in ``lookups``, which maps join keys to lookup tables.

    The facts are not shuffled for a lookup that has a broadcast hint from ``broadcast_if_small``.
    """
    for key, lookup in lookups.items():
        facts = facts.join(lookup, key, "left")
    return facts


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, preserving duplicates in ``df``."""
    return df.join(
        lookup_side(other.select(*keys).distinct()), list(keys), "left_semi"
    ).select(*df.columns)


def anti_join_non_null_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is non-null and does not exist in ``other``."""
    non_null_df = df.where(all_of(column(key).isNotNull() for key in keys))
    return non_null_df.join(
        lookup_side(other.select(*keys).distinct()), list(keys), "left_anti"
    ).select(*df.columns)


def diff_by_key(
    current: DataFrame, previous: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows added and the rows removed between ``previous`` and ``current``, compared by key."""
    return anti_join_non_null_keys(current, previous, keys), anti_join_non_null_keys(
        previous, current, keys
    )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    row_bytes = lit(_BYTES_PER_VALUE * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(
                octet_length(column(field.name).cast("string")), lit(0)
            )
    return sum_or_zero(row_bytes)


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` (see ``total_bytes``) is within the limit, or else a sort-merge hint."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
    )
    return broadcast(df) if size_bytes <= int(limit) else df.hint("merge")
