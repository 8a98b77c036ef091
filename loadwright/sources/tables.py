"""Read job input tables.

``location`` is either a folder containing a Parquet file or folder named ``NAME.parquet`` for each table, or
``catalog:DATABASE`` for the tables of a database in the Spark catalog.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.frames import conform_to_schema
from loadwright.sources import filesystem

CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession, location: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the table ``name``. An explicit ``schema`` skips inference, so no file is opened until an action runs."""
    if database := _parse_database_name(location):
        df = spark.table(f"{database}.{name}")
        return conform_to_schema(df, schema) if schema else df
    return spark.read.load(_path(location, name), "parquet", schema)


def read_table_if_present(
    spark: SparkSession, location: str, name: str
) -> DataFrame | None:
    """Read the table ``name``, or return None if it does not exist."""
    if database := _parse_database_name(location):
        exists = spark.catalog.tableExists(f"{database}.{name}")
    else:
        exists = filesystem.exists(spark, _path(location, name))
    return read_table(spark, location, name) if exists else None


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table ``name`` as a stream with the given ``schema``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if database := _parse_database_name(location):
        return conform_to_schema(reader.table(f"{database}.{name}"), schema)
    # The streaming file source requires a folder or a glob, and a glob can also match a single file.
    escaped_folder = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(location))
    return reader.schema(schema).parquet(_path(escaped_folder, f"{{{name}}}"))


def _parse_database_name(location: str) -> str | None:
    return (
        str(location).removeprefix(CATALOG_PREFIX)
        if str(location).startswith(CATALOG_PREFIX)
        else None
    )


def _path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"
