"""Validate and bulk load the daily feed's uploaded files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.times import format_run_folder
from loadwright.operators.listings import filter_by_bucket
from loadwright.operators.uploads import (
    csv_to_documents,
    read_uploads,
    validate_csv_files,
    filter_by_suffix,
)
from loadwright.plans import AS_OF
from loadwright.sources.catalog import bulk_load, get_or_create_database
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

RECORD_SCHEMA = "id bigint, name string, value double"


def list_uploaded_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the files in the feed's ``uploads`` bucket."""
    uploads = filter_by_bucket(read_table(spark, tables, "stored_objects"), "uploads")
    return uploads.select("object_key", "size_bytes", "modified_at", "body")


def csv_upload_validation(
    spark: SparkSession,
    tables: str,
    *,
    required: Sequence[str] = ("id", "name", "value"),
    non_negative: str = "value",
) -> DataFrame:
    """Check each uploaded CSV file for mismatched field counts, empty required fields and negative amounts."""
    return validate_csv_files(
        filter_by_suffix(list_uploaded_files(spark, tables), ".csv"),
        required,
        non_negative,
    )


def csv_bulk_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    table: str | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Append uploaded CSV records to a table and return each record with its load status."""
    output = resolve_output_folder(spark, output, "csv_bulk_load")
    return _load_records(
        read_uploads(list_uploaded_files(spark, tables), schema, [".csv"]),
        output,
        table,
        "append",
    )


def json_bulk_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    table: str | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Overwrite a table with the uploaded JSON records and report files that could not be parsed."""
    output = resolve_output_folder(spark, output, "json_bulk_load")
    return _load_records(
        read_uploads(list_uploaded_files(spark, tables), schema, [".json"]),
        output,
        table,
        "overwrite",
    )


def csv_to_text_documents(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    key_header: str = "id",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stage each uploaded CSV record as a labelled text document for the knowledge base."""
    output = resolve_output_folder(spark, output, "csv_to_text_documents")
    documents = csv_to_documents(
        filter_by_suffix(list_uploaded_files(spark, tables), ".csv"), key_header
    )
    return store(documents, f"{output}/stage/{format_run_folder(as_of)}")


def _load_records(
    records: DataFrame, output: str, table: str | None, mode: str
) -> DataFrame:
    """Load valid records, staging first so files are parsed once. Rejects remain in ``records/status=rejected``."""
    spark = records.sparkSession
    staged = store(records, f"{output}/records", split_by="status")
    table = table or f"{get_or_create_database(spark, output)}.uploaded_records"
    valid_records = staged.where(col("status") == "loaded").drop(
        "object_key", "record_no", "status"
    )
    write_report(
        spark, output, table=table, loaded_records=bulk_load(valid_records, table, mode)
    )
    return staged
