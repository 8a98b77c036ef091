"""Chunk and embed documents for the search index."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from loadwright.functions.columns import is_true
from loadwright.functions.pdf import PdfReader, read_text_layer
from loadwright.functions.text import chunks, is_blank
from loadwright.operators import documents
from loadwright.operators.embeddings import Embedder, EmbeddingModel, hash_terms
from loadwright.operators.frames import conform_to_schema, evaluate_once, union_all
from loadwright.plans.knowledge.pages import (
    METADATA_DEFAULTS,
    model_reply_sections,
    list_stored_documents,
)
from loadwright.sources.datasets import store
from loadwright.sources.objects import list_folder
from loadwright.sources.tables import read_table
from loadwright.sources.vector_table import VectorTable
from loadwright.sources.versioned import VersionedTable
from loadwright.workspace import checkpoint, resolve_output_folder

_REPLY_KEY_PATTERN = r"(?s)\A(.*)-page-([0-9]+)\.md\z"


def document_chunks(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    min_length: int = 512,
    max_length: int = 2000,
) -> DataFrame:
    """Split each document losslessly into chunks with stable IDs and write one row per chunk to ``chunks``."""
    output = resolve_output_folder(spark, output, "document_chunks")
    docs = evaluate_once(
        read_table(spark, tables, "documents"),
        chunks=chunks(col("text"), min_length, max_length),
    )
    total_length = aggregate(
        "chunks", lit(0).cast("bigint"), lambda total, chunk: total + length(chunk)
    )
    chunked = docs.select(
        "doc_id",
        "source",
        total_length.alias("total_length"),
        "chunks",
        transform(
            "chunks", lambda _, index: documents.chunk_id(col("doc_id"), index + 1)
        ).alias("chunk_ids"),
    )
    rows = docs.select(
        "doc_id", "source", posexplode_outer("chunks").alias("position", "text")
    )
    chunk_no = col("position") + 1
    chunk_id = documents.chunk_id(col("doc_id"), chunk_no).alias("chunk_id")
    rows = rows.where(chunk_no.isNotNull()).select(
        "doc_id", "source", chunk_no.alias("chunk_no"), chunk_id, "text"
    )
    store(rows, f"{output}/chunks")
    return chunked


def document_embeddings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    saved_model: str | None = None,
) -> DataFrame:
    """Embed each document using ``saved_model``, or a new model fitted on the texts and saved to ``model``."""
    # Term extraction costs far more than a shuffle, so rebalance regardless of the source partitioning.
    texts = (
        read_table(spark, tables, "documents")
        .select("doc_id", "text")
        .hint("rebalance", "doc_id")
    )
    terms = texts.select("doc_id", hash_terms(col("text")).alias("terms"))
    if saved_model:
        model = EmbeddingModel.load(spark, saved_model)
    else:
        terms = checkpoint(terms)
        model = EmbeddingModel.fit(terms)
        model.save(
            spark,
            f"{resolve_output_folder(spark, output, 'document_embeddings')}/model",
        )
    has_terms = size("terms") > 0
    embedding = when(has_terms, model.of_terms(col("terms")))
    return terms.select(
        "doc_id", has_terms.alias("embedded"), embedding.alias("embedding")
    )


def document_vector_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    source_folder: str | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Load text documents into the vector table and return each page reassembled from its stored chunks.

    Documents are read from ``source_folder`` if given, otherwise from the ``docs`` bucket.
    """
    output = resolve_output_folder(spark, output, "document_vector_load")
    listing = (
        list_folder(spark, source_folder)
        if source_folder
        else list_stored_documents(spark, tables)
    )
    stored_chunks = load_documents(
        documents.parse_text_documents(listing), listing, output, embedder
    )
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "chunk_id", "text")))
    pages = stored_chunks.groupBy("object_key", "page", "category").agg(
        sorted_chunks.alias("chunks"), F.max(size("embedding")).alias("dimensions")
    )
    return pages.select(
        "object_key",
        "page",
        array_join("chunks.text", "").alias("page_text"),
        "category",
        transform("chunks.text", lambda text: length(text)).alias("chunk_lengths"),
        col("chunks.chunk_id").alias("chunk_ids"),
        "dimensions",
    )


def pdf_vector_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    reader: PdfReader = read_text_layer,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Load stored PDFs into the vector table and return its chunks with their metadata and embeddings.

    An unreadable file gets one ``error`` row in both the result and the catalog. Its existing chunks are retained.
    """
    listing = list_stored_documents(spark, tables)
    output = resolve_output_folder(spark, output, "pdf_vector_load")
    # Persist the pages because PDF parsing is expensive and the load reads them more than once.
    extracted = store(
        documents.parse_pdf_documents(listing, reader), f"{output}/extracted"
    )
    failed = extracted.where(col("error").isNotNull()).select("object_key", "error")
    return union_all([load_documents(extracted, listing, output, embedder), failed])


def section_vector_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "replies",
    embedder: Embedder | None = None,
) -> DataFrame:
    """Load model-extracted page sections into the vector table as document chunks.

    Each page's reply is stored as ``DOCUMENT-page-N.md``. Replies with other names, unparseable replies and empty
    sections are quarantined in ``sections/usable=false`` so their pages can be retried.
    """
    output = resolve_output_folder(spark, output, "section_vector_load")
    sections = model_reply_sections(spark, tables, bucket=bucket).withColumns(
        {
            "document": regexp_extract("object_key", _REPLY_KEY_PATTERN, 1),
            "page": regexp_extract("object_key", _REPLY_KEY_PATTERN, 2).try_cast("int"),
        }
    )
    is_usable = is_true(col("page").isNotNull() & ~is_blank(col("content")))
    staged = store(
        sections.withColumn("usable", is_usable),
        f"{output}/sections",
        split_by="usable",
    ).where("usable")
    embedding = (embedder or EmbeddingModel.random())(col("text"))
    vectors = documents.sections_to_chunks(staged).withColumn("embedding", embedding)
    return VectorTable(spark, f"{output}/vectors", "chunk_id").upsert(
        vectors, reloaded=staged.select("document")
    )


def load_documents(
    parsed_docs: DataFrame,
    listing: DataFrame,
    target: str,
    embedder: Embedder | None = None,
    defaults: Mapping[str, str | None] = METADATA_DEFAULTS,
) -> DataFrame:
    """Chunk, tag and embed documents with ``pages``, upsert them into ``target/vectors`` and return that table.

    Each chunk inherits its file's metadata from the sidecars in ``listing``. ``target/catalog`` tracks every file
    processed so far, with its page and chunk counts and an ``error`` if it could not be read. The default
    embedder is a random projection of word counts.
    """
    embedder = embedder or EmbeddingModel.random()
    parsed_docs = conform_to_schema(
        parsed_docs, "object_key string, pages array<string>, error string"
    )
    readable = parsed_docs.where(col("error").isNull()).drop("error")
    files = documents.with_sidecar_metadata(readable, listing, defaults)
    # Embedding costs far more than a shuffle, so rebalance the chunks to avoid skew from large documents.
    tagged = documents.with_tags(
        documents.chunk_pages(files, "object_key").hint("rebalance", "chunk_id"), "text"
    )
    table = VectorTable(parsed_docs.sparkSession, f"{target}/vectors", "chunk_id")
    stored_chunks = table.upsert(
        tagged.withColumn("embedding", embedder(col("text"))),
        readable.select("object_key"),
    )
    _update_catalog(
        VersionedTable(parsed_docs.sparkSession, f"{target}/catalog"),
        parsed_docs,
        stored_chunks,
    )
    return stored_chunks


def _update_catalog(
    catalog: VersionedTable, parsed_docs: DataFrame, stored_chunks: DataFrame
) -> None:
    chunk_counts = stored_chunks.groupBy("object_key").count()
    entries = parsed_docs.select(
        "object_key", array_size("pages").alias("pages"), "error"
    )
    updates = entries.join(chunk_counts, "object_key", "left").withColumn(
        "chunks", coalesce("count", lit(0))
    )
    catalog.upsert(
        updates.select("object_key", "pages", "chunks", "error"), ["object_key"]
    )
