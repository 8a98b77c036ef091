"""Schema validation, schema export for other tools, and type inference for string columns."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
)

from loadwright.errors import CheckFailed
from loadwright.functions.columns import FLOATING_TYPES, column, is_missing
from loadwright.functions.numbers import plain_decimal_text
from loadwright.functions.text import is_full_match, null_if_empty
from loadwright.functions.times import TIMESTAMP_TYPES, parse_iso_time, strftime
from loadwright.operators.frames import get_string_columns

# Map Spark types to ``RequiredColumn`` kinds and to SQL types for reporting extracts. The first match is used.
_TYPE_KINDS = (
    (StringType, "varchar"),
    (IntegralType, "integer"),
    (TIMESTAMP_TYPES, "timestamp"),
    (DateType, "date"),
)
_EXTRACT_TYPES = (
    (LongType, "BIGINT"),
    (IntegralType, "INT"),
    (FLOATING_TYPES, "DOUBLE"),
    (BooleanType, "BOOL"),
    (TIMESTAMP_TYPES, "TIMESTAMP"),
    (DateType, "DATE"),
)
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
UPLOAD_TIME_FORMAT = "%m/%d/%Y %I:%M:%S %p"


class RequiredColumn(NamedTuple):
    """A column that a table must have; ``kind`` is varchar, integer, timestamp, date or other."""

    name: str
    kind: str
    nullable: bool


def aggregate_per_column(
    df: DataFrame,
    fields: Sequence[StructField],
    measures: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per field with ``column_name`` and the aggregates built by ``measures``, in a single scan."""
    structs = []
    for field in fields:
        aggregates = [expr.alias(name) for name, expr in measures(field).items()]
        structs.append(struct(lit(field.name).alias("column_name"), *aggregates))
    return df.agg(array(*structs).alias("columns")).select(inline("columns"))


def check_required_columns(
    df: DataFrame, required_columns: Sequence[RequiredColumn]
) -> DataFrame:
    """Return ``actual_kind``, ``null_count`` and ``issue`` (missing, type, nulls; null if none) per required column."""
    rows = []
    for name, expected_kind, nullable in required_columns:
        if name in df.columns:
            kind = _classify_type(df.schema[name].dataType, _TYPE_KINDS, "other")
            null_count = count_if(column(name).isNull())
            issue = (
                lit("type")
                if kind != expected_kind
                else when((null_count > 0) & lit(not nullable), "nulls")
            )
        else:
            kind = None
            null_count = lit(None)
            issue = lit("missing")
        rows.append(
            struct(
                lit(name), lit(kind).cast("string"), null_count.cast("bigint"), issue
            )
        )
    row_schema = "struct<column_name: string, actual_kind: string, null_count: bigint, issue: string>"
    return df.agg(
        array(*(row.cast(row_schema) for row in rows)).alias("columns")
    ).select(inline("columns"))


def enforce_required_columns(report_df: DataFrame) -> None:
    """Raise ``CheckFailed`` if ``check_required_columns`` reported any issues."""
    qualified_name = concat_ws(
        ".",
        *(name for name in ("table_name", "column_name") if name in report_df.columns),
    )
    if (
        issues := report_df.where(col("issue").isNotNull())
        .select(qualified_name, "issue")
        .collect()
    ):
        raise CheckFailed(
            "; ".join(f"{column_name}: {issue}" for column_name, issue in issues)
        )


def infer_extract_schema(df: DataFrame) -> DataFrame:
    """Return each column's ``ordinal``, ``sql_type`` and ``nullable`` flag, inferring nullability from the data."""
    return aggregate_per_column(
        df,
        df.schema.fields,
        lambda field: {
            "ordinal": lit(df.columns.index(field.name) + 1),
            "sql_type": lit(_classify_type(field.dataType, _EXTRACT_TYPES, "TEXT")),
            "nullable": count_if(is_missing(field)) > 0,
        },
    )


def infer_text_types(df: DataFrame) -> DataFrame:
    """Return the narrowest ``inferred_type`` that fits all non-empty values of each string column.

    The candidates are bigint, double and timestamp; a single non-conforming value leaves the column as a string.
    ``present``, ``numbers`` and ``times`` count the non-empty, numeric and timestamp values.
    """
    names = get_string_columns(df)
    value = col("value")
    values_df = df.select(
        posexplode(array(*map(column, names)).cast("array<string>")).alias(
            "position", "value"
        )
    )
    # Add an empty string per column so that every column gets a result row even if the table is empty.
    placeholder_df = df.sparkSession.range(len(names), numPartitions=1).select(
        col("id").cast("int"), lit("")
    )
    counts_df = (
        values_df.union(placeholder_df)
        .groupBy("position")
        .agg(
            count_if(value != "").alias("present"),
            count_if(is_full_match(value, _INTEGER_PATTERN)).alias("whole_numbers"),
            count_if(is_full_match(value, _NUMBER_PATTERN)).alias("numbers"),
            count(parse_iso_time(value)).alias("times"),
        )
    )
    non_empty_count = col("present")
    data_type = (
        when(non_empty_count == 0, "string")
        .when(col("whole_numbers") == non_empty_count, "bigint")
        .when(col("numbers") == non_empty_count, "double")
        .when(col("times") == non_empty_count, "timestamp")
        .otherwise("string")
    )
    name = lit(names).cast("array<string>")[col("position")]
    return counts_df.select(
        name.alias("column_name"),
        "present",
        "numbers",
        "times",
        data_type.alias("inferred_type"),
    )


def cast_text_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types inferred by ``infer_text_types``; empty strings in cast columns become null."""
    dtypes = {
        name: dtype.replace("timestamp", "timestamp_ntz")
        for name, dtype in types.items()
        if dtype != "string"
    }
    return df.withColumns(
        {
            name: null_if_empty(column(name)).cast(dtype)
            for name, dtype in dtypes.items()
        }
    )


def format_for_upload(
    df: DataFrame, time_format: str = UPLOAD_TIME_FORMAT, max_length: int | None = None
) -> DataFrame:
    """Format columns as strings for bulk upload: null and NaN empty, times in UTC, text truncated to ``max_length``."""

    def format_column(field: StructField) -> Column:
        value = column(field.name)
        if isinstance(field.dataType, StringType):
            return value if max_length is None else substring(value, 1, max_length)
        if isinstance(field.dataType, FLOATING_TYPES):
            return plain_decimal_text(value.cast("double"))
        if isinstance(field.dataType, BooleanType):
            return when(value, "True").when(~value, "False")
        if field.dataType.typeName() == "timestamp":
            value = convert_timezone(None, lit("UTC"), value)
        return (
            strftime(value, time_format)
            if isinstance(field.dataType, TIMESTAMP_TYPES)
            else value.cast("string")
        )

    return df.select(
        [
            coalesce(format_column(field), lit("")).alias(field.name)
            for field in df.schema
        ]
    )


def _classify_type(
    data_type: DataType, type_mappings: Sequence[tuple], default: str
) -> str:
    return next(
        (name for types, name in type_mappings if isinstance(data_type, types)), default
    )
