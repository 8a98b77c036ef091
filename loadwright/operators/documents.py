"""Prepare documents for a knowledge base by converting rows and files to pages, chunks and sections with metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substr,
    transform,
    unbase64,
    when,
)

from loadwright.functions import page_tags
from loadwright.functions.binary import is_base64
from loadwright.functions.columns import bind, column
from loadwright.functions.json_values import (
    is_json_object,
    json_elements,
    to_json_object,
    json_string,
    parse_json,
)
from loadwright.functions.paths import file_name, replace_suffix
from loadwright.functions.pdf import PdfReader, extract_pdf_pages, read_text_layer
from loadwright.functions.templates import format_labelled_lines
from loadwright.functions.text import (
    chunks,
    extract_fenced_block,
    null_if_empty,
    strip_white_space,
    utf8_text,
)
from loadwright.operators.frames import (
    evaluate_once,
    explode_with_position,
    with_descriptions,
)
from loadwright.operators.ordering import get_latest_per_key, with_group_row_number

SIDECAR_SUFFIX = "-metadata.json"
PDF_DATA_URI_PREFIX = "data:application/pdf;base64,"

# Maps each section column to its source field in the model's JSON reply.
SECTION_FIELD_MAPPING = {
    "content": "content",
    "content_type": "type",
    "heading": "section",
    "security": "security",
}


def rows_to_documents(
    df: DataFrame,
    key: str,
    descriptions: Mapping[str, str],
    metadata: Mapping[str, str],
    text: Column | None = None,
) -> DataFrame:
    """Convert each row to a document: ``doc_id``, metadata and ``text``, by default labelled with column descriptions.

    ``metadata`` maps each metadata column to its source column, whose description becomes the column comment.
    """
    documents = df.select(
        column(key).cast("string").alias("doc_id"),
        (format_labelled_lines(descriptions) if text is None else text).alias("text"),
        *(column(source).alias(name) for name, source in metadata.items()),
    )
    column_comments = {
        name: descriptions[source]
        for name, source in metadata.items()
        if source in descriptions
    }
    return with_descriptions(documents, column_comments)


def extract_inline_files(df: DataFrame, key: str, content_column: str) -> DataFrame:
    """Decode the base64 files in ``content_column``, each with a JSON sidecar containing the other columns.

    ``status`` is ``missing``, ``invalid`` or ``written``; only ``written`` rows have a ``file_name``, ``body``,
    ``sidecar_name`` and ``sidecar``. PDFs are detected by their data URI prefix; other files get a ``.blob`` suffix.
    """
    text = column(content_column)
    stem = column(key).cast("string")
    is_pdf = text.startswith(PDF_DATA_URI_PREFIX)
    payload = when(is_pdf, substr(text, lit(len(PDF_DATA_URI_PREFIX) + 1))).otherwise(
        text
    )
    status = (
        when(null_if_empty(payload).isNull(), "missing")
        .when(is_base64(payload), "written")
        .otherwise("invalid")
    )
    file_columns = {
        "file_name": concat(stem, when(is_pdf, ".pdf").otherwise(".blob")),
        "body": unbase64(payload),
        "sidecar_name": concat(stem, lit(SIDECAR_SUFFIX)),
        "sidecar": to_json_object(
            *(column(name) for name in df.columns if name != content_column)
        ),
    }
    is_written = col("_status") == "written"
    return evaluate_once(df, _status=status).select(
        column(key),
        col("_status").alias("status"),
        *(when(is_written, value).alias(name) for name, value in file_columns.items()),
    )


def with_sidecar_metadata(
    documents: DataFrame, listing: DataFrame, defaults: Mapping[str, str | None]
) -> DataFrame:
    """Add ``filename``, ``sidecar_state`` and a column for each default, overridden by the document's sidecar.

    The sidecar of ``a/b.pdf`` is ``a/b-metadata.json`` in ``listing``. Its state is ``none``, ``broken`` or
    ``used``. Only string fields override the defaults.
    """
    parsed = evaluate_once(
        listing.where(col("object_key").endswith(SIDECAR_SUFFIX)),
        _json=parse_json(utf8_text(col("body"))),
    )
    metadata_fields = [json_string(col("_json"), name).alias(name) for name in defaults]
    sidecars = parsed.select(
        col("object_key").alias("_sidecar_key"),
        when(is_json_object(col("_json")), "used").otherwise("broken").alias("_state"),
        struct(*metadata_fields).alias("_members"),
    )
    join_condition = replace_suffix(col("object_key"), SIDECAR_SUFFIX) == col(
        "_sidecar_key"
    )
    return documents.join(sidecars, join_condition, "left").select(
        *documents.columns,
        file_name(col("object_key")).alias("filename"),
        coalesce("_state", lit("none")).alias("sidecar_state"),
        *(
            coalesce(col("_members")[name], lit(default)).alias(name)
            for name, default in defaults.items()
        ),
    )


def parse_text_documents(listing: DataFrame) -> DataFrame:
    """Split each ``.txt`` file with a non-null body into ``pages`` on form feeds."""
    files = listing.where(col("object_key").endswith(".txt") & col("body").isNotNull())
    return files.withColumn("pages", split(utf8_text(col("body")), "\f")).drop("body")


def parse_pdf_documents(
    listing: DataFrame, reader: PdfReader = read_text_layer
) -> DataFrame:
    """Extract the ``pages`` of each ``.pdf`` file, or record an ``error`` if it cannot be read."""
    files = listing.where(col("object_key").endswith(".pdf"))
    return (
        evaluate_once(files, _pdf=extract_pdf_pages(col("body"), reader))
        .select("*", "_pdf.*")
        .drop("body", "_pdf")
    )


def explode_pages(documents: DataFrame) -> DataFrame:
    """Return one row per 1-based ``page`` with its ``page_text``. A document without pages keeps one row with nulls."""
    pages = documents.select(
        "*", posexplode_outer("pages").alias("page", "page_text")
    ).drop("pages")
    return pages.withColumn("page", col("page") + 1)


def with_tags(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``heading``, ``content_type`` and ``security`` tags derived from ``text_column``."""
    return df.withColumns(
        {
            "heading": page_tags.heading(column(text_column)),
            "content_type": page_tags.content_type(column(text_column)),
            "security": page_tags.detect_security_tags(column(text_column)),
        }
    )


def chunk_id(document_id: Column, chunk_no: Column) -> Column:
    """Return a deterministic ID for a document's n-th chunk, so that reloading replaces the existing chunk."""
    return sha2(concat_ws("#", document_id, chunk_no), 256)


def chunk_pages(
    documents: DataFrame, key: str, min_length: int = 512, max_length: int = 2000
) -> DataFrame:
    """Split the non-blank ``pages`` into one row per chunk: ``page``, ``chunk_no``, ``chunk_id`` and ``text``.

    ``chunk_no`` starts at 1 and continues across pages. It is computed within the document's row to avoid a shuffle.
    """

    def chunk_page(page: Column, index: Column) -> Column:
        page_chunks = chunks(
            when(page.rlike(r"[^ \t\r\n]"), page), min_length, max_length
        )
        return transform(
            page_chunks,
            lambda chunk: struct((index + 1).alias("page"), chunk.alias("text")),
        )

    other_columns = [name for name in documents.columns if name != "pages"]
    exploded_chunks = posexplode(flatten(transform("pages", chunk_page))).alias(
        "_position", "_chunk"
    )
    chunk_no = col("_position") + 1
    return documents.select(*other_columns, exploded_chunks).select(
        *other_columns,
        "_chunk.page",
        chunk_no.alias("chunk_no"),
        chunk_id(column(key), chunk_no).alias("chunk_id"),
        "_chunk.text",
    )


def parse_reply_sections(
    replies: DataFrame, reply: Column, keys: Sequence[str]
) -> DataFrame:
    """Parse each LLM reply, a JSON array optionally wrapped in a code fence, into one row per section.

    A reply that is not a complete array yields one row with ``section_no`` 0 and ``parsed`` set to false.
    """
    sections = explode_with_position(
        replies, _parse_reply_elements(reply), "section_no"
    )
    return sections.select(
        *keys,
        "section_no",
        (col("section_no") > 0).alias("parsed"),
        *(
            json_string(col("element"), field).alias(name)
            for name, field in SECTION_FIELD_MAPPING.items()
        ),
    )


def select_preferred_replies(replies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select one ``reply`` per key, preferring parseable replies and then the highest ``reply_id``."""
    flagged_replies = evaluate_once(
        replies, _readable=_parse_reply_elements(col("reply")).isNotNull()
    )
    return get_latest_per_key(flagged_replies, keys, ["_readable", "reply_id"]).drop(
        "_readable"
    )


def sections_to_chunks(sections: DataFrame) -> DataFrame:
    """Convert sections with a ``document`` and ``page`` to chunks, numbered by ``chunk_no`` within each document."""
    numbered = with_group_row_number(
        sections, ["document"], ["page", "object_key", "section_no"], "chunk_no"
    )
    tags = regexp_extract_all(coalesce("security", lit("")), lit(r"\w+"), 0)
    return numbered.select(
        "document",
        "page",
        "chunk_no",
        chunk_id(col("document"), col("chunk_no")).alias("chunk_id"),
        col("content").alias("text"),
        "content_type",
        "heading",
        tags.alias("security"),
    )


def _parse_reply_elements(reply: Column) -> Column:
    payload = bind(reply, lambda text: extract_fenced_block(text, "json"))
    return json_elements(parse_json(bind(payload, strip_white_space)))
