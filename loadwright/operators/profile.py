"""Column profiling. Each profile returns one row per column; the number of scans is independent of the column count.

``columns`` restricts a profile to the listed columns; names not in the table are skipped. NaN is treated as null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    mode,
    month,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    weekday,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import FLOATING_TYPES, column, is_missing, sum_or_zero
from loadwright.functions.json_values import to_json_object
from loadwright.functions.numbers import finite_or_null
from loadwright.functions.text import is_blank
from loadwright.functions.times import TIMESTAMP_TYPES, seconds_between
from loadwright.operators.frames import create_local_df
from loadwright.operators.ordering import get_top_n_per_group
from loadwright.operators.quantiles import (
    approximate_quantiles,
    group_for_sketch_merge,
    exact_quantiles,
)
from loadwright.operators.schemas import aggregate_per_column

QUARTILES = {"q25": 0.25, "median_value": 0.5, "q75": 0.75}

_SECONDS_PER_DAY = 86_400


def summarize_dataset(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, int]:
    """Return the row count, column count and number of profiled columns."""
    profiled_columns = [
        name for name in df.columns if columns is None or name in columns
    ]
    return {
        "rows": df.count(),
        "columns": len(df.columns),
        "columns_profiled": len(profiled_columns),
    }


def basic_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact row, null and distinct counts, plus true and false counts for boolean columns."""
    fields = _fields(df, columns, DataType)
    value, row_count = col("value"), col("rows")
    is_boolean = col("column_name").isin(
        [f.name for f in fields if isinstance(f.dataType, BooleanType)]
    )
    counts_df = (
        _value_counts(df, fields, _comparable_text)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            sum_or_zero(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("unique_count"),
            when(is_boolean, sum_or_zero(when(value == "true", row_count))).alias(
                "true_count"
            ),
            when(is_boolean, sum_or_zero(when(value == "false", row_count))).alias(
                "false_count"
            ),
        )
    )
    return counts_df.select(
        "column_name",
        "total_rows",
        "null_count",
        coalesce(try_divide("null_count", "total_rows"), lit(0.0)).alias("null_share"),
        "unique_count",
        coalesce(try_divide("unique_count", "total_rows"), lit(0.0)).alias(
            "unique_share"
        ),
        "true_count",
        "false_count",
        try_divide("true_count", col("true_count") + col("false_count")).alias(
            "true_share"
        ),
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows, replacing non-finite values with null."""
    fields = _fields(df, columns, NumericType)
    null_rows_df = create_local_df(
        df.sparkSession,
        [(f.name, None) for f in fields],
        "column_name string, value double",
    )
    return _unpivot_columns(
        df, fields, lambda field: finite_or_null(column(field.name))
    ).union(null_rows_df)


def numeric_profile(values_df: DataFrame) -> DataFrame:
    """Compute min, max, mean, sample stddev, exact quartiles and sign counts of ``unpivot_numeric_columns`` output."""
    value = col("value")
    stats_df = values_df.groupBy("column_name").agg(
        count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("std_value"),
        count_if(value == 0).alias("zero_count"),
        count_if(value < 0).alias("negative_count"),
        count_if(value > 0).alias("positive_count"),
    )
    profile_df = stats_df.join(
        exact_quantiles(values_df, ["column_name"], "value", QUARTILES),
        "column_name",
        "left",
    )
    return profile_df.select(*stats_df.columns[:6], *QUARTILES, *stats_df.columns[6:])


def text_profile(
    df: DataFrame, columns: Sequence[str] | None = None, top_n: int = 5
) -> DataFrame:
    """Compute length statistics in code points, empty and blank counts, and the most frequent values."""
    counts_df = _value_counts(
        df, _fields(df, columns, StringType), lambda field: column(field.name)
    )
    value = col("value")
    row_count = col("rows")
    length = F.length("value").cast("bigint")
    length_stats_df = counts_df.groupBy("column_name").agg(
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        try_divide(
            F.sum(length * row_count), F.sum(when(value.isNotNull(), row_count))
        ).alias("avg_length"),
        sum_or_zero(when(value == "", row_count)).alias("empty_count"),
        sum_or_zero(when(is_blank(value), row_count)).alias("blank_count"),
    )
    # Rank nulls last instead of filtering them out, so both branches reuse the same shuffle of the counts.
    ranked_df = get_top_n_per_group(
        counts_df, ["column_name"], [value.isNull(), row_count.desc(), value], top_n
    )
    top = sort_array(
        collect_list(when(value.isNotNull(), struct("rank", "value", "rows")))
    )
    top_df = ranked_df.groupBy("column_name").agg(
        top["value"].alias("top_values"), top["rows"].alias("top_counts")
    )
    return length_stats_df.join(top_df, "column_name", "left")


def datetime_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute min, max, range in whole days, and the most common year, month and weekday (Monday is 0)."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        earliest = F.min(value).cast("timestamp_ntz")
        latest = F.max(value).cast("timestamp_ntz")
        return {
            "min_value": earliest,
            "max_value": latest,
            "range_days": floor(
                floor(seconds_between(earliest, latest)).cast("bigint")
                / _SECONDS_PER_DAY
            ),
            "common_year": mode(year(value), deterministic=True),
            "common_month": mode(month(value), deterministic=True),
            "common_weekday": mode(weekday(value), deterministic=True),
        }

    return aggregate_per_column(
        df, _fields(df, columns, (DateType, *TIMESTAMP_TYPES)), build_aggregates
    )


def full_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the basic profile with type-specific statistics in a ``numeric``, ``text`` or ``datetime`` struct."""
    fields = _fields(df, columns, DataType)
    profilers = (
        (
            "numeric",
            NumericType,
            lambda: numeric_profile(unpivot_numeric_columns(df, columns)),
        ),
        ("text", StringType, lambda: text_profile(df, columns)),
        (
            "datetime",
            (DateType, *TIMESTAMP_TYPES),
            lambda: datetime_profile(df, columns),
        ),
    )
    profile_df = basic_profile(df, columns)
    for name, types, profiler in profilers:
        if any(isinstance(field.dataType, types) for field in fields):
            stats_df = profiler()
            nested_df = stats_df.select(
                "column_name", struct(*stats_df.columns[1:]).alias(name)
            )
            profile_df = profile_df.join(nested_df, "column_name", "left")
    return profile_df


def approximate_distinct_profile(
    df: DataFrame, columns: Sequence[str] | None = None, precision: int = 15
) -> DataFrame:
    """Estimate distinct counts using HyperLogLog sketches, with a standard error of ``1.04 / sqrt(2 ** precision)``.

    Only the sketches are shuffled. Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    fields = _fields(df, columns, DataType)

    def build_summary(field: StructField) -> Column:
        value = (
            column(field.name)
            if isinstance(field.dataType, AtomicType)
            else _comparable_text(field)
        )
        sketch = hll_sketch_agg(
            when(~is_missing(field), xxhash64(value)), precision
        ).alias("sketch")
        return struct(
            count("*").alias("rows"), count_if(is_missing(field)).alias("nulls"), sketch
        )

    def merge_summaries(field: StructField) -> dict[str, Column]:
        rows, nulls = (
            sum_or_zero(column(field.name)[name]) for name in ("rows", "nulls")
        )
        estimate = hll_sketch_estimate(hll_union_agg(column(field.name)["sketch"]))
        return {
            "total_rows": rows,
            "null_count": nulls,
            "unique_estimate": least(estimate, rows - nulls),
        }

    summaries_df = group_for_sketch_merge(df).agg(
        *(build_summary(field).alias(field.name) for field in fields)
    )
    return aggregate_per_column(summaries_df, fields, merge_summaries)


def approximate_quartile_profile(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact count, min and max, plus quartiles with a relative rank error of at most ``rank_error``."""
    fields = _fields(df, columns, NumericType)
    values = {
        field.name: when(~is_missing(field), column(field.name).cast("double"))
        for field in fields
    }
    quartiles = {name: get("quantiles", index) for index, name in enumerate(QUARTILES)}
    stats_df = approximate_quantiles(df, values, list(QUARTILES.values()), rank_error)
    sorted_df = stats_df.repartition(1).sortWithinPartitions(
        array_position(lit(list(values)), stats_df.column_name)
    )
    return sorted_df.withColumns(quartiles).drop("quantiles")


def aggregate_by_dimensions(
    df: DataFrame, dimensions: dict[str, Column], measure: str
) -> DataFrame:
    """Compute ``rows`` and a measure's ``total``, ``average`` and exact ``median``, per dimension and overall.

    The grand total row has ``dimension`` set to ``all`` and is returned even for an empty table.
    """
    keys = ["dimension", "dimension_value"]
    dimension_structs = [
        struct(lit(name).alias(keys[0]), value.cast("string").alias(keys[1]))
        for name, value in {**dimensions, "all": lit(None)}.items()
    ]
    long_df = df.select(
        inline(array(*dimension_structs)),
        column(measure).alias("value"),
        lit(1).alias("rows"),
    )
    placeholder_df = create_local_df(
        df.sparkSession, [("all", 0)], "dimension string, rows int"
    )
    totals_df = (
        long_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("value").alias("total"),
            try_divide(F.sum("value").cast("double"), count("value")).alias("average"),
        )
    )
    median_df = exact_quantiles(long_df, keys, "value", {"median": 0.5}).select(
        struct(*keys).alias("group"), "median"
    )
    return (
        totals_df.withColumn("group", struct(*keys))
        .join(median_df, "group", "left")
        .drop("group")
    )


def summarize_daily_activity(
    df: DataFrame, time_column: str, value_column: str
) -> DataFrame:
    """Return ``rows`` per ``day``, with the ``distinct_values`` and ``nulls`` counts for ``value_column``."""
    return df.groupBy(column(time_column).cast("date").alias("day")).agg(
        count("*").alias("rows"),
        count_distinct(column(value_column)).alias("distinct_values"),
        count_if(column(value_column).isNull()).alias("nulls"),
    )


def _fields(
    df: DataFrame, columns: Sequence[str] | None, types: type | tuple[type, ...]
) -> list[StructField]:
    fields = [
        f
        for f in df.schema
        if isinstance(f.dataType, types) and (columns is None or f.name in columns)
    ]
    if not fields:
        raise ConfigurationError("the table has no column that this profile applies to")
    return fields


def _unpivot_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    value_fn: Callable[[StructField], Column],
) -> DataFrame:
    values_df = df.select([value_fn(field).alias(field.name) for field in fields])
    return values_df.unpivot(
        [], [column(field.name) for field in fields], "column_name", "value"
    )


def _value_counts(
    df: DataFrame,
    fields: Sequence[StructField],
    text_fn: Callable[[StructField], Column],
) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value``. Every column gets a null row, even if its count is 0."""
    counts_df = (
        _unpivot_columns(df, fields, text_fn)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    return counts_df.union(
        create_local_df(
            df.sparkSession,
            [(field.name, None, 0) for field in fields],
            counts_df.schema,
        )
    )


def _comparable_text(field: StructField) -> Column:
    """Convert a column to canonical strings that are equal if and only if the original values are equal."""
    value = column(field.name)
    if isinstance(field.dataType, FLOATING_TYPES):
        value = when(value == 0, 0.0).when(~isnan(value), value)
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif not isinstance(field.dataType, AtomicType):
        value = when(value.isNotNull(), to_json_object(value))
    return value.cast("string")
