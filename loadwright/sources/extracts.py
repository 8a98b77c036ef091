"""Build reporting extracts from multiple files and update them incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError, TableStateError, require_choice
from loadwright.operators.frames import conform_to_schema, create_local_df
from loadwright.sources import filesystem
from loadwright.sources.datasets import read_dataset, write_dataset
from loadwright.sources.versioned import VersionedTable

DELIVERY_MODES = ("publish", "append", "upsert", "delete")


def read_parquet_inputs(
    spark: SparkSession, input_paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet inputs into one DataFrame, matching columns by name and filling missing ones with null.

    An explicit ``schema`` avoids reading every file's footer to merge schemas.
    """
    if not input_paths and schema is None:
        raise ConfigurationError("there are no input files to take a schema from")
    if not input_paths:
        return create_local_df(spark, [], schema)
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.option("recursiveFileLookup", True).parquet(*input_paths)


def build_extract(
    spark: SparkSession,
    input_paths: Sequence[str],
    folder: str,
    schema: StructType | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Combine Parquet inputs into ``folder/extract``, report input and row counts, and read the extract back.

    If set, ``source_column`` holds the parent folder name of each row's source file, without any ``column=`` prefix.
    """
    df = read_parquet_inputs(spark, input_paths, schema)
    if source_column:
        parent_folder = substring_index(
            substring_index(input_file_name(), "/", -2), "/", 1
        )
        df = df.withColumn(source_column, substring_index(parent_folder, "=", -1))
    row_count = write_dataset(df, f"{folder}/extract", mode="replace")
    filesystem.write_report(spark, folder, inputs=len(input_paths), rows=row_count)
    return read_dataset(spark, f"{folder}/extract", "parquet", df.schema)


@dataclass
class FileDelivery:
    """The files in a batch that were applied, and those skipped for exceeding the size limit."""

    applied: list[str] = field(default_factory=list)
    failed: list[str] = field(default_factory=list)


class PublishedSource:
    """A versioned data source that stays queryable during updates. Each batch creates one complete version."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = VersionedTable(spark, path)
        self.keys = list(keys)

    def deliver(self, df: DataFrame, mode: str) -> DataFrame:
        """Apply a batch of rows and return the new table version.

        ``publish`` overwrites the table, ``append`` adds rows without checking keys, ``upsert`` replaces all rows
        with matching keys and inserts the rest, and ``delete`` removes all rows with matching keys.
        """
        require_choice("mode", mode, DELIVERY_MODES)
        if mode == "publish":
            return self.table.write(df)
        current_df = self.table.read()
        if current_df is None:
            raise TableStateError(
                f"{self.table.path} must be published before an {mode}"
            )
        if mode == "delete":
            return self.table.delete(df.select(*self.keys))
        df = conform_to_schema(df, current_df.schema)
        return (
            self.table.append(df)
            if mode == "append"
            else self.table.upsert(df, self.keys)
        )

    def deliver_files(
        self, paths: Sequence[str], mode: str, max_file_bytes: int | None = None
    ) -> FileDelivery:
        """Apply Parquet files as a single batch.

        In ``upsert`` mode, files larger than ``max_file_bytes`` are skipped and reported as failed.
        """
        spark, delivery = self.table.spark, FileDelivery()
        has_size_limit = mode == "upsert" and max_file_bytes is not None
        for path in paths:
            too_large = (
                has_size_limit and filesystem.total_bytes(spark, path) > max_file_bytes
            )
            (delivery.failed if too_large else delivery.applied).append(path)
        if delivery.applied:
            self.deliver(read_parquet_inputs(spark, delivery.applied), mode)
        return delivery
