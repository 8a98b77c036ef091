"""Read and write datasets partitioned into folders by date or name."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from loadwright.functions.columns import column
from loadwright.operators.frames import create_local_df
from loadwright.operators.joins import lookup_side
from loadwright.sources import filesystem

_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

# Keeps each compressed file small enough to be read, validated and archived as a single value.
TEXT_RECORDS_PER_FILE = 20_000


def partition_folders(
    spark: SparkSession, path: str, partition_column: str
) -> dict[str, str]:
    """Map each non-null value of a dataset's top-level partition column to its folder."""
    prefix = f"{partition_column}="
    names = [
        name
        for name in filesystem.list_child_names(spark, path)
        if name.startswith(prefix)
    ]
    return {
        unquote(name[len(prefix) :]): f"{path}/{name}"
        for name in names
        if name != prefix + _NULL_FOLDER
    }


def read_partition_slice(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
) -> DataFrame:
    """Read the partitions with values from ``lower_bound`` to ``upper_bound`` inclusive, compared as strings.

    Partitions are pruned before Spark reads the dataset, so files in other partitions are never listed.
    """
    folders = partition_folders(spark, path, partition_column)
    selected_folders = [
        folder
        for value, folder in folders.items()
        if lower_bound <= value <= upper_bound
    ]
    data_fields = [field for field in schema if field.name != partition_column]
    full_schema = StructType(
        [*data_fields, StructField(partition_column, StringType())]
    )
    if not selected_folders:
        return create_local_df(spark, [], full_schema)
    df = (
        spark.read.schema(full_schema)
        .option("basePath", path)
        .parquet(*selected_folders)
    )
    return df.select(*map(column, full_schema.names))


def write_text_in_folders(
    df: DataFrame,
    path: str,
    text: Column,
    folder: Column,
    key: str,
    compression: str = "gzip",
    records_per_file: int = TEXT_RECORDS_PER_FILE,
) -> None:
    """Write one text record per row to plain subfolders such as ``2024/03/07``, replacing any previous output.

    A small partition is written as one file. A large one is salted on the unique ``key`` into as many files as
    needed, so tasks render and compress them in parallel. Spark can only write ``column=value`` folders, so they
    are renamed after the write commits.
    """
    spark = df.sparkSession
    output_df = df.withColumn("folder", coalesce(folder, lit("undated")))
    counts_df = output_df.groupBy("folder").agg(
        ceil(count("*") / records_per_file).alias("_files")
    )
    salted_df = output_df.join(lookup_side(counts_df), "folder").withColumn(
        "_salt", pmod(xxhash64(key), "_files")
    )
    output_df = salted_df.hint("rebalance", col("folder"), col("_salt"))
    filesystem.set_aside(spark, path)
    writer = output_df.select(text.alias("value"), "folder").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.partitionBy("folder").text(path, compression=compression)
    written_folders = partition_folders(spark, path, "folder")
    filesystem.move(
        spark, {source: f"{path}/{name}" for name, source in written_folders.items()}
    )
