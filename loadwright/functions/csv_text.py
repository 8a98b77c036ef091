"""Parse a column of CSV text (RFC 4180) into records and fields.

Spark's CSV reader operates on paths and does not expose record positions or each file's header, which per-file
validation needs. The regexes use possessive quantifiers, so they run in linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from loadwright.functions.text import null_if_empty

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines and preserving quoted line breaks."""
    return array_remove(
        regexp_extract_all(coalesce(text, lit("")), lit(_RECORD), 1), ""
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"((?:{_QUOTED})?+[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def get_field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Look up a field by header name, returning null if it is empty or ``name`` is not in the header."""
    return null_if_empty(get(fields, (array_position(header, name) - 1).cast("int")))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
