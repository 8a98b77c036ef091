"""Extract page text, metadata, tags and sections from stored documents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, posexplode_outer, when

from loadwright.functions.paths import has_suffix
from loadwright.functions.pdf import PdfReader, read_text_layer
from loadwright.functions.text import chunks, utf8_text
from loadwright.operators import documents
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.listings import filter_by_bucket
from loadwright.sources.datasets import store
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

METADATA_DEFAULTS = {
    "category": "general",
    "subcategory": "general",
    "lob": "",
    "insured": None,
}


def list_stored_documents(
    spark: SparkSession, tables: str, bucket: str = "docs"
) -> DataFrame:
    """List the knowledge base files in ``bucket``."""
    return filter_by_bucket(read_table(spark, tables, "stored_objects"), bucket).select(
        "object_key", "body"
    )


def document_sidecar_metadata(
    spark: SparkSession,
    tables: str,
    *,
    defaults: Mapping[str, str | None] = METADATA_DEFAULTS,
) -> DataFrame:
    """Return each document's metadata, with values from its sidecar file overriding ``defaults``."""
    listing = list_stored_documents(spark, tables)
    files = listing.where(has_suffix(col("object_key"), (".pdf", ".txt"))).select(
        "object_key"
    )
    return documents.with_sidecar_metadata(files, listing, defaults)


def page_security_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each text document page with its heading, content type and sensitive data categories."""
    pages = documents.explode_pages(
        documents.parse_text_documents(list_stored_documents(spark, tables))
    )
    return documents.with_tags(pages, "page_text").drop("page_text")


def pdf_page_text(
    spark: SparkSession, tables: str, *, reader: PdfReader = read_text_layer
) -> DataFrame:
    """Extract the text of each stored PDF page. An unreadable file produces a single row with ``error`` set."""
    pages = documents.explode_pages(
        documents.parse_pdf_documents(list_stored_documents(spark, tables), reader)
    )
    return pages.select("object_key", "page", col("page_text").alias("text"), "error")


def binder_page_text(
    spark: SparkSession, tables: str, *, reader: PdfReader = read_text_layer
) -> DataFrame:
    """Extract page text from inline binder PDFs so they can be indexed without an export."""
    binders = documents.extract_inline_files(
        read_table(spark, tables, "binder_info"), "policy_id", "doc"
    )
    files = binders.select("policy_id", col("file_name").alias("object_key"), "body")
    pages = documents.explode_pages(documents.parse_pdf_documents(files, reader))
    return pages.select("policy_id", "page", col("page_text").alias("text"), "error")


def model_reply_sections(
    spark: SparkSession, tables: str, *, bucket: str = "replies"
) -> DataFrame:
    """Parse stored language model replies into one row per document section."""
    return documents.parse_reply_sections(
        list_stored_documents(spark, tables, bucket),
        utf8_text(col("body")),
        ["object_key"],
    )


def library_page_sections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select one model reply per page of the PDF library and parse it into sections.

    A page may have several replies. The latest parseable one is used, so a refused or truncated retry cannot
    replace it. A page with no parseable reply gets one row in ``sections/parsed=false`` so it can be retried.
    Replies for files that are not in the library are dropped.
    """
    output = resolve_output_folder(spark, output, "library_page_sections")
    files = broadcast_if_small(
        read_table(spark, tables, "document_files").select(
            "file_id", "file_name", "category"
        )
    )
    replies = read_table(spark, tables, "page_replies").join(files, "file_id")
    preferred_replies = documents.select_preferred_replies(replies, ["file_id", "page"])
    sections = documents.parse_reply_sections(
        preferred_replies, col("reply"), [*files.columns, "page", "reply_id"]
    )
    return store(sections, f"{output}/sections", split_by="parsed")


def page_image_sections(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    vision_model: PdfReader | None = None,
) -> DataFrame:
    """Split each stored PDF page into sections with a heading, content type and security tags.

    ``vision_model`` takes a PDF, sends each page image to a model, and returns one JSON array of sections per page.
    These are persisted to ``replies`` because they are expensive to generate. No vision model is bundled: without
    one, sections come from the text layer and tags from pattern matching. ``method`` records which was used.
    """
    listing = list_stored_documents(spark, tables)
    pages = documents.explode_pages(
        documents.parse_pdf_documents(listing, vision_model or read_text_layer)
    )
    if vision_model:
        replies = store(
            pages,
            f"{resolve_output_folder(spark, output, 'page_image_sections')}/replies",
        )
        sections = documents.parse_reply_sections(
            replies, col("page_text"), ["object_key", "page", "error"]
        )
        parse_error = when(~col("parsed"), "the answer is no JSON array")
        sections = sections.withColumn("error", coalesce("error", parse_error))
    else:
        page_chunks = pages.select(
            "*", posexplode_outer(chunks(col("page_text"))).alias("position", "content")
        )
        sections = documents.with_tags(page_chunks, "content").withColumns(
            {
                "section_no": coalesce(col("position") + 1, lit(0)),
                "security": array_join("security", ","),
            }
        )
    method = lit("vision_model" if vision_model else "text_layer").alias("method")
    return sections.select(
        "object_key",
        "page",
        "section_no",
        *documents.SECTION_FIELD_MAPPING,
        method,
        "error",
    )
