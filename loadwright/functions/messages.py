"""Extract schema ids from topic messages and format messages as pipe-delimited records."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    conv,
    get,
    length,
    lit,
    replace,
    substr,
    substring,
    transform,
    when,
)

from loadwright.functions.columns import is_true
from loadwright.functions.text import ascii_printable, is_full_match

# Wire format: a zero magic byte and a four-byte big-endian schema id, followed by the payload.
_FRAME_LENGTH = 5
_SCHEMA_HEADER = "(?i)schema[-_]id"

# Output format: the field delimiter, its replacement inside field values, and the null placeholder.
SEPARATOR = "|"
SEPARATOR_REPLACEMENT = "¦"
NULL_TEXT = "NULL"


def is_framed(value: Column) -> Column:
    """Check whether a message value starts with the wire-format prefix."""
    return is_true(
        (length(value) >= _FRAME_LENGTH) & (substring(value, 1, 1) == lit(b"\x00"))
    )


def extract_frame_schema_id(value: Column) -> Column:
    """Extract the schema id (which may be 0) from the wire-format prefix, or null if the value is unframed."""
    return when(
        is_framed(value), conv(F.hex(substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def extract_payload(value: Column) -> Column:
    """Return the payload after the wire-format prefix, or the whole value if it is unframed."""
    return when(is_framed(value), substr(value, lit(_FRAME_LENGTH + 1))).otherwise(
        value
    )


def extract_header_schema_id(headers: Column, max_digits: int | None = 18) -> Column:
    """Return the first all-digit ``schema-id`` or ``schema_id`` header (case-insensitive) as a string, or null."""
    schema_id_headers = F.filter(
        headers,
        lambda header: is_full_match(header["header_key"], _SCHEMA_HEADER)
        & is_full_match(
            header["header_value"].cast("string"), f"[0-9]{{1,{max_digits or ''}}}"
        ),
    )
    return get(schema_id_headers, 0)["header_value"].cast("string")


def schema_id(value: Column, headers: Column) -> Column:
    """Resolve the schema id from the wire-format prefix, falling back to the headers and then to null."""
    return coalesce(
        extract_frame_schema_id(value), extract_header_schema_id(headers).cast("bigint")
    )


def pipe_field(value: Column) -> Column:
    """Format a value as a printable ASCII field, replacing embedded delimiters and writing null as ``NULL``."""
    text = ascii_printable(coalesce(value.cast("string"), lit(NULL_TEXT)))
    return replace(text, lit(SEPARATOR), lit(SEPARATOR_REPLACEMENT))


def format_pipe_record(*values: Column) -> Column:
    """Format a pipe-delimited record with one field per value."""
    return concat_ws(SEPARATOR, *map(pipe_field, values))


def format_pipe_record_from_array(values: Column) -> Column:
    """Format a pipe-delimited record with one field per array element."""
    return array_join(transform(values, pipe_field), SEPARATOR)


def format_header_record(
    topic: Column,
    partition: Column,
    start: Column,
    end: Column,
    exported_at: datetime,
    *extra: Column,
) -> Column:
    """Format the header record for offsets ``start`` to ``end`` inclusive. The count includes offset gaps."""
    export_time = lit(exported_at.isoformat())
    return concat_ws(
        SEPARATOR,
        lit("HEADER"),
        topic,
        partition,
        start,
        end,
        export_time,
        end - start + 1,
        *extra,
    )
