"""Incrementally load files as they arrive in a source folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.sources.datasets import external_read_options


def load_new_files(
    spark: SparkSession,
    source_path: str,
    schema: StructType | str,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append rows from unprocessed files to ``folder/table`` and return that table.

    New files are detected by name, regardless of how old their rows are. Spark's file sink tracks committed files
    in a metadata log, so output from an interrupted batch is never read.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**external_read_options(file_format))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = transform(reader.load(source_path))
    table_path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(table_path, checkpointLocation=f"{folder}/position").awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(table_path)
