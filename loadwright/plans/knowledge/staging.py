"""Stage rows and files for knowledge base ingestion."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, lit, stack

from loadwright.functions.binary import checksum
from loadwright.functions.times import format_run_folder
from loadwright.operators.documents import extract_inline_files, rows_to_documents
from loadwright.operators.frames import union_all
from loadwright.plans import AS_OF
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.objects import write_objects
from loadwright.sources.tables import read_table
from loadwright.sources.topics import publish_to_folder, to_messages
from loadwright.workspace import resolve_output_folder

# The label for each binder column in the document text, and the source column for each metadata field.
BINDER_DESCRIPTIONS = {
    "company": "Insurance Company Name",
    "policy_number": "Unique Policy Identifier",
    "broker": "Name of Insurance Broker",
    "coverage_territory": "Geographical Area of Coverage",
}
BINDER_METADATA = {
    "insured": "company",
    "policyid": "policy_number",
    "territory": "coverage_territory",
    "broker": "broker",
}
INDEX_QUEUE = "documents.to_index"


def binder_text_documents(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    descriptions: Mapping[str, str] = BINDER_DESCRIPTIONS,
    metadata: Mapping[str, str] = BINDER_METADATA,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stage each binder as a labelled text document with metadata and publish its indexing message to ``queue``."""
    output = resolve_output_folder(spark, output, "binder_text_documents")
    documents = rows_to_documents(
        read_table(spark, tables, "binder_info"), "policy_id", descriptions, metadata
    )
    staged = store(documents, f"{output}/stage/{format_run_folder(as_of)}")
    doc_paths = staged.select("doc_id", col("_metadata.file_path").alias("file"))
    messages = to_messages(
        doc_paths,
        INDEX_QUEUE,
        col("doc_id"),
        doc_paths.columns,
        {"source": lit("binder_info")},
    )
    write_report(
        spark,
        output,
        queued=publish_to_folder(
            messages, f"{output}/queue/{format_run_folder(as_of)}", "replace"
        ),
    )
    return staged


def binder_blob_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each binder's inline document to ``landing`` as a file, with a JSON sidecar of its other columns."""
    output = resolve_output_folder(spark, output, "binder_blob_export")
    binders = extract_inline_files(
        read_table(spark, tables, "binder_info"), "policy_id", "doc"
    )
    stacked_files = stack(
        lit(2), "file_name", "body", "sidecar_name", col("sidecar").cast("binary")
    )
    file_count = write_objects(
        binders.select(stacked_files.alias("object_key", "body")), f"{output}/landing"
    )
    write_report(spark, output, files_written=file_count)
    return binders.select(
        "policy_id",
        "status",
        "file_name",
        length("body").cast("bigint").alias("size_bytes"),
        checksum(col("body")).alias("sha256"),
        "sidecar_name",
        "sidecar",
    )


def knowledge_base_union(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Union files, web pages and binders into one staged document table, preserving source-specific columns."""
    output = resolve_output_folder(spark, output, "knowledge_base_union")

    def read_source(kb_type: str, table: str, id_column: str, *columns) -> DataFrame:
        df = read_table(spark, tables, table)
        return df.select(
            lit(kb_type).alias("kb_type"), col(id_column).alias("source_id"), *columns
        )

    binder_text = concat_ws("\n", "policy_number", "company", "broker")
    sources = [
        read_source("files", "documents", "doc_id", "text", "lang"),
        read_source("web", "pages", "page_id", col("html").alias("text"), "url"),
        read_source(
            "db",
            "binder_info",
            "policy_id",
            binder_text.alias("text"),
            col("company").alias("insured"),
        ),
    ]
    return store(union_all(sources), f"{output}/stage/{format_run_folder(as_of)}")
