"""Exact quantiles for groups of any size, and single-scan approximate quantiles.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead uses a histogram to
locate the narrow bucket containing each target rank, then refines only that bucket. Histograms are pre-aggregated,
so raw values are never shuffled; two scans are usually enough.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    from_json,
    inline,
    lit,
    log2,
    nullif,
    percentile_approx,
    posexplode,
    signum,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from loadwright.functions.columns import sum_or_zero
from loadwright.functions.numbers import finite_or_null
from loadwright.operators.frames import create_local_df
from loadwright.operators.joins import lookup_side

# Buckets with at most this many values are sorted in one task; larger ones are split into finer buckets first.
MAX_SORTED_VALUES = 200_000

# Per-partition sketches are first merged across this many tasks, so the final task only merges their results.
NUM_MERGE_GROUPS = 64

_BUCKETS_PER_DOUBLING = 64
_REFINEMENT_BUCKETS = 8192


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return one row per group that has a finite value, with a quantile column for each named probability.

    Quantile p of n ascending values is at position p * (n - 1), linearly interpolated between adjacent values.
    Null is treated as a regular grouping key.
    """
    number = col("number")
    values_df = df.select(
        struct(*group_keys).alias("group"),
        finite_or_null(col(value_column)).alias("number"),
    )
    values_df = values_df.where(number.isNotNull()).withColumn(
        "bucket", _logarithmic_bucket(number)
    )

    group_window = Window.partitionBy("group")
    buckets_df = _histogram(values_df, "group", "bucket").withColumns(
        {
            "total": F.sum("size").over(group_window),
            "before": _count_preceding_values(group_window),
        }
    )
    max_rank = col("total") - 1
    ranks = [
        round_fn(max_rank * p)
        for p in probabilities.values()
        for round_fn in (floor, ceil)
    ]
    targets_df = lookup_side(
        _filter_buckets_containing_rank(
            buckets_df.withColumn("rank", explode(array_distinct(array(*ranks))))
        )
    )

    while not targets_df.where(
        (col("size") > max_sorted_values) & (col("low") < col("high"))
    ).isEmpty():
        scaled = (number - col("low")) / nullif(col("high") - col("low"), lit(0.0))
        targets_df = lookup_side(
            _refine_target_buckets(
                values_df, targets_df, floor(scaled * _REFINEMENT_BUCKETS)
            )
        )

    grouped_targets = _refine_target_buckets(values_df, targets_df, number).groupBy(
        "group"
    )
    quantiles = [
        _interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    ]
    return grouped_targets.agg(*quantiles).select("group.*", *probabilities)


def group_for_sketch_merge(df: DataFrame) -> GroupedData:
    """Group rows into merge groups so that each partition builds one sketch, regardless of the partition count."""
    return df.withColumn(
        "_merge_group", spark_partition_id() % NUM_MERGE_GROUPS
    ).groupBy("_merge_group")


def approximate_quantiles(
    df: DataFrame,
    values: Mapping[str, Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``column_name``, ``value_count``, ``min_value``, ``max_value`` and ``quantiles`` per named double column.

    The relative rank error is at most ``rank_error``. Half of the error budget goes to each merge group's sketch,
    and half to approximating that group with evenly spaced, equally weighted points.
    """
    num_points = math.ceil(2 / rank_error)
    midpoints = from_json(
        lit(str([(i + 0.5) / num_points for i in range(num_points)])), "array<double>"
    )
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *(
                agg_fn(value).alias(label)
                for label, agg_fn in (("size", count), ("low", F.min), ("high", F.max))
            ),
            percentile_approx(value, midpoints, num_points).alias("points"),
        )
        for name, value in values.items()
    ]
    summaries_df = (
        group_for_sketch_merge(df)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )
    placeholder_df = create_local_df(
        df.sparkSession, [[name] for name in values], "column_name string"
    )
    points_df = summaries_df.select(
        "*", posexplode("points").alias("place", "point")
    ).drop("points")
    points_df = points_df.unionByName(placeholder_df, allowMissingColumns=True)

    column_window = Window.partitionBy("column_name")
    running_total = F.sum("size").over(
        column_window.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("size").over(column_window)
    cdf_df = points_df.withColumns(
        {"from": (running_total - col("size")) / total, "to": running_total / total}
    )
    matches = size(
        F.filter(
            lit(list(probabilities)), lambda p: (col("from") < p) & (p <= col("to"))
        )
    )
    return cdf_df.groupBy("column_name").agg(
        sum_or_zero(when(col("place") == 0, col("size"))).alias("value_count"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        sort_array(
            flatten(collect_list(when(matches > 0, array_repeat("point", matches))))
        ).alias("quantiles"),
    )


def _logarithmic_bucket(number: Column) -> Column:
    """Assign values to disjoint log-scale buckets about 1% wide, without needing to know the data's range."""
    magnitude = coalesce(floor(log2(F.abs(number)) * _BUCKETS_PER_DOUBLING), lit(0))
    return magnitude * 3 + signum(number).cast("int")


def _histogram(values_df: DataFrame, *group_keys: Column | str) -> DataFrame:
    aggregates = (
        count("*").alias("size"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )
    return values_df.groupBy(*group_keys).agg(*aggregates)


def _count_preceding_values(window: Window) -> Column:
    return F.sum("size").over(window.orderBy("low")) - col("size")


def _filter_buckets_containing_rank(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.where(
        col("rank").between(col("before"), col("before") + col("size") - 1)
    )


def _refine_target_buckets(
    df: DataFrame, targets_df: DataFrame, sub_bucket: Column
) -> DataFrame:
    """Replace each target bucket with the sub-bucket that contains the target rank."""
    matched_df = df.join(targets_df, ["group", "bucket"]).where(
        col("number").between(col("low"), col("high"))
    )
    buckets_df = _histogram(
        matched_df,
        "group",
        "bucket",
        "rank",
        "total",
        "before",
        sub_bucket.alias("part"),
    ).drop("part")
    preceding_count = col("before") + _count_preceding_values(
        Window.partitionBy("group", "rank")
    )
    return _filter_buckets_containing_rank(
        buckets_df.withColumn("before", preceding_count)
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("total") - 1) * probability
    lower = F.max(when(col("rank") == floor(position), col("low")))
    upper = F.max(when(col("rank") == ceil(position), col("low")))
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
