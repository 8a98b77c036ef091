"""Upload data to the CRM."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.columns import sum_or_zero
from loadwright.operators.callbacks import BatchSender, push_batches
from loadwright.operators.frames import extract_fields
from loadwright.operators.schemas import format_for_upload
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

UPLOAD_COLUMNS = (
    "contact_id",
    "last_name",
    "email",
    "note",
    "age",
    "balance",
    "opted_in",
    "created_at",
)


def crm_upload_format(
    spark: SparkSession,
    tables: str,
    *,
    columns: Sequence[str] = UPLOAD_COLUMNS,
    max_length: int | None = 4000,
) -> DataFrame:
    """Format contacts for CRM bulk upload: all strings, with US-format timestamps and long values truncated."""
    return format_for_upload(
        read_table(spark, tables, "crm_contacts").select(*columns),
        max_length=max_length,
    )


def dry_run_sender(batch_no: int, contacts: pa.Table) -> None:
    """Simulate CRM validation without sending: reject the batch if any contact has neither email nor phone."""
    if pc.any(
        pc.and_(contacts["email"].is_null(), contacts["phone"].is_null())
    ).as_py():
        raise ValueError(
            f"batch {batch_no} holds a contact with neither email nor phone"
        )


def crm_batched_upload(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    sender: BatchSender = dry_run_sender,
    batch_size: int = 200,
    attempts: int = 1,
    max_concurrent: int | None = None,
) -> DataFrame:
    """Push all contacts to ``sender`` in all-or-nothing batches and return the result of each batch."""
    output = resolve_output_folder(spark, output, "crm_batched_upload")
    contacts = extract_fields(read_table(spark, tables, "crm_contacts"))
    metrics = Observation()
    results = push_batches(
        contacts,
        "contact_id",
        batch_size,
        sender,
        attempts,
        max_concurrent=max_concurrent,
    ).observe(
        metrics,
        sum_or_zero("row_count").alias("rows_processed"),
        sum_or_zero(col("row_count") - col("rows_failed")).alias("rows_successful"),
        sum_or_zero("rows_failed").alias("rows_failed"),
    )
    batches = store(results, f"{output}/batches")
    write_report(spark, output, **metrics.get)
    return batches
