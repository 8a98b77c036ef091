"""DataFrame utilities for column projection, unions and expression evaluation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    posexplode_outer,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import any_of, column, is_missing
from loadwright.functions.predicates import Condition, compile_condition


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few configuration or result rows. Reading it needs no Python worker."""
    schema = to_struct_type(schema).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_counts_df(spark: SparkSession, **counts: int) -> DataFrame:
    """Create a single-row DataFrame with one column per named count."""
    return create_local_df(
        spark, [list(counts.values())], ", ".join(f"{name} bigint" for name in counts)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ConfigurationError("there is nothing to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    columns = [
        (column(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in to_struct_type(schema).toNullable()
    ]
    return df.select(columns)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it, and may move it into a lambda
    that runs per element. It does neither to the output of a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def explode_with_position(
    df: DataFrame, elements: Column, position_column: str
) -> DataFrame:
    """Explode an array into one row per ``element`` with its 1-based position.

    A null array yields one row with position 0.
    """
    array_df = evaluate_once(df, _elements=elements)
    array_df = evaluate_once(array_df, _is_null=col("_elements").isNull())
    rows = array_df.select(
        *df.columns,
        "_is_null",
        posexplode_outer("_elements").alias("_position", "element"),
    )
    rows = rows.where(col("_is_null") | col("_position").isNotNull())
    return rows.select(
        *df.columns,
        coalesce(col("_position") + 1, lit(0)).alias(position_column),
        "element",
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def with_descriptions(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach descriptions as column comments, which are preserved in Parquet files and catalog tables."""
    return df.select(
        [
            (
                column(name).alias(name, metadata={"comment": descriptions[name]})
                if name in descriptions
                else column(name)
            )
            for name in df.columns
        ]
    )


def drop_null_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.where(
        ~any_of(is_missing(df.schema[name]) for name in columns or df.columns)
    )


def extract_fields(
    df: DataFrame,
    fields: Sequence[str] | None = None,
    where: Condition | None = None,
    drop_prefixes: Sequence[str] = ("attributes",),
    max_text_length: int | None = None,
    repair_utf8: bool = False,
) -> DataFrame:
    """Select ``fields`` (all columns by default) from the rows that match ``where``.

    Columns that start with ``drop_prefixes`` are metadata added by the source API and are dropped. Strings are
    truncated to ``max_text_length`` code points, and ``repair_utf8`` replaces invalid bytes with U+FFFD.
    """
    string_columns = set(get_string_columns(df))

    def clean_column(name: str) -> Column:
        result = column(name)
        if name in string_columns and repair_utf8:
            result = make_valid_utf8(result)
        if name in string_columns and max_text_length is not None:
            result = substring(result, 1, max_text_length)
        return result.alias(name)

    rows = df if where is None else df.where(compile_condition(where))
    return rows.select(
        [
            clean_column(name)
            for name in fields or df.columns
            if not name.startswith(tuple(drop_prefixes))
        ]
    )
