"""Strict JSON parsing: malformed documents yield null, and values are never coerced between JSON types.

Spark's variant type rejects valid documents that are large or have duplicate keys, and ``from_json`` alone cannot
distinguish ``"7"`` from ``7``. Parsed values are therefore stored as type-tagged text: strings get a ``:`` prefix,
numbers get a ``:`` suffix, and all other values remain JSON with their strings and numbers tagged the same way.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import bind, is_true

_PATH_SEGMENT = re.compile(r'(?P<member>[^\[\]"]*)(?P<indexes>(?:\[[0-9]+\])*)')

_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# A number used as an object key is left untagged so that it still fails to parse.
_NUMBER = r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*+:)"
_UNCLOSED_STRING = r'(")(?s:.*)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_json(text: Column) -> Column:
    """Parse ``text`` into this module's type-tagged form, or null unless it is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array that
    ends with an untagged sentinel 0, which is the second element only if there is no trailing content.

    Document and string sizes are unlimited, and the maximum nesting depth is 1,000. For duplicate keys, the last
    value is used.
    """
    tagged = regexp_replace(
        text, f"{_STRING}|{_NUMBER}|{_UNCLOSED_STRING}", '"$2:$1"$3'
    )
    with_sentinel = json_elements(concat(lit("["), tagged, lit(",0]")))
    return bind(
        with_sentinel,
        lambda pair: when(get(pair, 1) == "0", coalesce(pair[0], lit("null"))),
    )


def json_elements(document: Column) -> Column:
    """Return the elements of a parsed JSON array, or null for any other value."""
    return from_json(document, "array<string>", _STRICT_JSON_OPTIONS)


def is_json_object(document: Column) -> Column:
    """Check whether a parsed value is a JSON object."""
    return is_true(document.startswith("{"))


def json_value(document: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at a dotted path such as ``response.jobs[0].state``.

    Returns null if the path is missing or the JSON type does not match: ``"7"`` is not a number, ``7`` is not a
    string and ``7.0`` is not an integer. Dates and timestamps are parsed from JSON strings.
    """
    for step in _parse_path(path):
        if isinstance(step, int):
            document = get(json_elements(document), step)
        else:
            document = from_json(
                document,
                StructType().add(f":{step}", StringType()),
                _STRICT_JSON_OPTIONS,
            )[f":{step}"]
    if isinstance(data_type, IntegralType):
        pattern = r"\A(-?[0-9]+):"
    elif isinstance(data_type, FractionalType):
        pattern = r"\A([-0-9][^:]*):"
    else:
        pattern = (
            r"\A(true|false)" if isinstance(data_type, BooleanType) else r"(?s)\A:(.*)"
        )
    return get(regexp_extract_all(document, lit(pattern), 1), 0).try_cast(data_type)


def json_string(document: Column, path: str) -> Column:
    """Extract the JSON string at ``path``, or null if there is none."""
    return json_value(document, path, StringType())


def json_integer(document: Column, path: str) -> Column:
    """Extract the 64-bit JSON integer at ``path``, or null if there is none."""
    return json_value(document, path, LongType())


def to_json_object(*cols: Column | str) -> Column:
    """Serialise columns as a single-line JSON object, preserving nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*cols), options)


def _parse_path(path: str) -> list[str | int]:
    steps = []
    for segment in map(_PATH_SEGMENT.fullmatch, path.split(".")):
        if not (segment and segment.group()):
            raise ConfigurationError(f"{path!r} is no dotted JSON path")
        steps += [
            *filter(None, [segment["member"]]),
            *map(int, re.findall("[0-9]+", segment["indexes"])),
        ]
    return steps
