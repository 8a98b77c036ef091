"""Catalog table DDL, bulk loads, external tables and partition management."""

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, replace, str_to_map, url_decode
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError, TableStateError, require_choice
from loadwright.functions.columns import column, quote_name, sum_or_zero
from loadwright.operators.frames import conform_to_schema, create_local_df, union_all

IF_EXISTS_MODES = ("raise", "ignore", "replace")
LOAD_MODES = ("append", "overwrite", "replace")


def get_or_create_database(spark: SparkSession, folder: str) -> str:
    """Return the name of the database stored under ``folder``, creating the database if needed."""
    name = f"loadwright_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    # Use a unique location: an in-memory catalog loses its tables on restart and cannot recreate them over old files.
    location = f"{folder}/tables-{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
    )
    return name


def create_table(
    spark: SparkSession, table: str, schema: StructType, if_exists: str = "raise"
) -> bool:
    """Create an empty table and return whether it was created.

    If the table exists, ``raise`` raises ``TableStateError``, ``ignore`` leaves it unchanged and ``replace``
    drops it first.
    """
    require_choice("if_exists", if_exists, IF_EXISTS_MODES)
    if spark.catalog.tableExists(table):
        if if_exists == "raise":
            raise TableStateError(f"table {table} already exists")
        if if_exists == "ignore":
            return False
        drop_table(spark, table)
    spark.catalog.createTable(table, source="parquet", schema=schema.toNullable())
    return True


def drop_table(spark: SparkSession, table: str, if_missing: str = "raise") -> bool:
    """Drop a table and return whether it existed. An external table's files are not deleted."""
    require_choice("if_missing", if_missing, ("raise", "ignore"))
    if not spark.catalog.tableExists(table):
        if if_missing == "raise":
            raise TableStateError(f"table {table} does not exist")
        return False
    spark.sql(f"DROP TABLE {_quote_table_name(table)}")
    return True


def truncate_table(spark: SparkSession, table: str) -> None:
    """Delete all rows from a managed table, keeping its definition."""
    if not spark.catalog.tableExists(table):
        raise TableStateError(f"table {table} does not exist")
    spark.sql(f"TRUNCATE TABLE {_quote_table_name(table)}")


def bulk_load(
    df: DataFrame, table: str, mode: str = "append", create: bool = True
) -> int:
    """Load ``df`` into a table and return the number of rows loaded.

    ``append`` adds rows, ``overwrite`` replaces the existing rows, and ``replace`` also replaces the schema.
    Columns are matched by name, and those missing from the input are filled with null. An empty input never
    deletes rows in any mode, so a missing feed cannot wipe a table.
    """
    require_choice("mode", mode, LOAD_MODES)
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(table)
    if not table_exists and not create:
        raise TableStateError(f"table {table} does not exist")
    if (
        table_exists
        and mode != "append"
        and df.isEmpty()
        and not spark.table(table).isEmpty()
    ):
        return 0

    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    if mode == "replace" or not table_exists:
        observed_df.write.saveAsTable(table, format="parquet", mode="overwrite")
    else:
        schema = spark.table(table).schema
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ConfigurationError(f"table {table} has no columns {unknown_columns}")
        conform_to_schema(observed_df, schema).write.insertInto(
            table, overwrite=mode == "overwrite"
        )
    return observation.get["rows"]


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create an external table at ``location`` if it does not exist. ``schema`` includes the partition columns."""
    _require_parameters(
        table=table, schema=schema, location=location, file_format=file_format
    )
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {_quote_table_name(table)} ({schema.toNullable().toDDL()})"
    ]
    clauses.append(f"USING {quote_name(file_format)}")
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{_sql_string_literal(k)} {_sql_string_literal(v)}' for k, v in options.items())})"
        )
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})")
    spark.sql(" ".join([*clauses, f"LOCATION {_sql_string_literal(location)}"]))


def add_partitions(
    spark: SparkSession, table: str, partitions: Iterable[tuple[Mapping[str, str], str]]
) -> None:
    """Register (partition spec, location) pairs in a single statement, skipping existing partitions."""
    # Spark's in-memory catalog overwrites an existing partition's location even with IF NOT EXISTS.
    seen_keys = {
        frozenset(row.asDict().items())
        for row in list_partitions(spark, table).collect()
    }
    clauses = []
    for spec, location in partitions:
        _require_parameters(partition=spec, location=location)
        partition_key = frozenset((name, str(value)) for name, value in spec.items())
        if partition_key not in seen_keys:
            seen_keys.add(partition_key)
            clauses.append(
                f"{_partition_clause(spec)} LOCATION {_sql_string_literal(location)}"
            )
    if clauses:
        spark.sql(
            f"ALTER TABLE {_quote_table_name(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Return the registered partitions, with one string column per partition column."""
    metadata_json = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_table_name(table)} AS JSON"
    ).first()[0]
    partition_columns = json.loads(metadata_json).get("partition_columns", [])
    partition_values = str_to_map(
        replace("partition", lit("+"), lit("%2B")), lit("/"), lit("=")
    )
    partitions_df = spark.sql(f"SHOW PARTITIONS {_quote_table_name(table)}")
    return partitions_df.select(
        *(url_decode(partition_values[name]).alias(name) for name in partition_columns)
    )


def partition_exists(spark: SparkSession, table: str, spec: Mapping[str, str]) -> bool:
    """Return whether the catalog has a partition matching ``spec``."""
    return not spark.sql(
        f"SHOW PARTITIONS {_quote_table_name(table)} {_partition_clause(spec)}"
    ).isEmpty()


def partition_totals(
    spark: SparkSession,
    table: str,
    amount_column: str,
    expected_values: Iterable[str] = (),
) -> DataFrame:
    """Return each partition's ``row_count`` and the sum of ``amount_column`` as ``total``.

    The table must have exactly one partition column. Partitions in ``expected_values`` that are missing from the
    catalog are included with ``registered`` set to false.
    """
    registered_df = list_partitions(spark, table)
    (partition_column,) = registered_df.columns
    dfs = [
        create_local_df(spark, zip(expected_values), registered_df.schema),
        registered_df.withColumn("_registered", lit(True)),
        spark.table(table).select(
            column(partition_column).cast("string"),
            column(amount_column).alias("_amount"),
            lit(1).alias("_row"),
        ),
    ]
    return (
        union_all(dfs)
        .groupBy(column(partition_column))
        .agg(
            (count("_registered") > 0).alias("registered"),
            count("_row").alias("row_count"),
            sum_or_zero("_amount").alias("total"),
        )
    )


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return each column's position, name, data type, nullability and partition flag."""
    rows = [
        (
            ordinal,
            column_info.name,
            column_info.dataType,
            column_info.nullable,
            column_info.isPartition,
        )
        for ordinal, column_info in enumerate(spark.catalog.listColumns(table), 1)
    ]
    schema = "ordinal int, column_name string, data_type string, nullable boolean, is_partition boolean"
    return create_local_df(spark, rows, schema)


def _quote_table_name(table: str) -> str:
    return ".".join(quote_name(part.strip("`")) for part in table.split("."))


def _sql_string_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(spec: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{quote_name(name)} = {_sql_string_literal(value)}' for name, value in spec.items())})"


def _require_parameters(**parameters: object) -> None:
    if missing := [name for name, value in parameters.items() if not value]:
        raise ConfigurationError(f"missing parameters: {', '.join(missing)}")
