"""Tasks that move data into and out of tables."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.times import utc_now
from loadwright.operators.frames import to_struct_type, create_counts_df
from loadwright.sources import catalog
from loadwright.sources.datasets import Source, read_configured_source
from loadwright.sources.jdbc import import_to_landing, load_database_table
from loadwright.sources.partitions import partition_folders
from loadwright.sources.sql_script import run_script


def import_database(
    spark: SparkSession,
    *,
    connection: Mapping[str, str],
    query: str,
    split_by: str,
    landing: str,
    splits: int = 4,
    separator: str = "\x01",
    boundary_query: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Import a query in parallel splits into a landing folder. ``connection`` holds ``url`` and other JDBC options."""
    jdbc_options = {name: value for name, value in connection.items() if name != "url"}
    import_options = {
        "split_by": split_by,
        "splits": splits,
        "separator": separator,
        "boundary_query": boundary_query,
    }
    return import_to_landing(
        spark,
        connection["url"],
        query,
        landing,
        as_of or utc_now(),
        options=jdbc_options,
        **import_options,
    )


def load_table(
    spark: SparkSession,
    *,
    source: Source,
    table: str,
    mode: str = "append",
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bulk-load a source into a Spark catalog table, or into a JDBC table if ``connection`` is given."""
    df = read_configured_source(spark, source)
    row_count = (
        load_database_table(df, table, connection, mode)
        if connection
        else catalog.bulk_load(df, table, mode)
    )
    return create_counts_df(spark, loaded_rows=row_count)


def register_partitions(
    spark: SparkSession,
    *,
    table: str,
    schema: str,
    location: str,
    partition_column: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create an external table at ``location`` if it does not exist, and register new subfolders as partitions."""
    catalog.create_external_table(
        spark,
        table,
        to_struct_type(schema),
        location,
        [partition_column],
        file_format,
        options,
    )
    partition_paths = partition_folders(spark, location, partition_column)
    catalog.add_partitions(
        spark,
        table,
        [({partition_column: value}, path) for value, path in partition_paths.items()],
    )
    return catalog.list_partitions(spark, table)


def run_sql(
    spark: SparkSession,
    *,
    script: str,
    variables: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a multi-statement Spark SQL script and return its last result."""
    return run_script(spark, script, variables, parameters)[-1]
