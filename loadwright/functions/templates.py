"""Column functions that render rows as text, from a template or as labelled lines."""

import re
from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    lit,
    replace,
    substring_index,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import column
from loadwright.functions.text import flatten_line_breaks
from loadwright.functions.times import TIMESTAMP_TYPES, strftime

_FIXED_POINT = re.compile(r"(?P<currency>[$€£¥]?)(?P<grouped>,?)\.(?P<places>[0-9]+)f")


def render_template(
    template: str,
    schema: StructType,
    on_one_line: Callable[[Column], Column] = flatten_line_breaks,
) -> Column:
    """Render each row as a string using a ``str.format``-style template.

    ``{name}`` refers to a column of ``schema``; ``{rate:.3f}`` formats a number, ``{premium:$,.2f}`` a currency amount
    and ``{start:%d.%m.%Y}`` a date or timestamp. Null renders as an empty string, without a currency symbol. String
    values are passed through ``on_one_line`` to prevent newline injection.
    """
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            if name not in schema.fieldNames():
                raise ConfigurationError(
                    f"the template names {name!r}, which is no column"
                )
            parts.append(_format_field(schema[name], spec, on_one_line))
    return concat_ws("", *parts)


def format_labelled_lines(labels: Mapping[str, str]) -> Column:
    """Render a ``Label: value`` line for each non-null column. ``labels`` maps column names to labels."""
    lines = [
        concat(lit(f"{label}: "), column(name).cast("string"))
        for name, label in labels.items()
    ]
    return concat_ws("\n", *lines)


def _format_field(
    field: StructField, spec: str, on_one_line: Callable[[Column], Column]
) -> Column:
    value = column(field.name)
    if not spec:
        if isinstance(field.dataType, StringType):
            return on_one_line(value)
        text = value.cast("string")
        return (
            substring_index(text, ".", 1)
            if isinstance(field.dataType, TIMESTAMP_TYPES)
            else text
        )
    if isinstance(field.dataType, (DateType, *TIMESTAMP_TYPES)):
        return strftime(value, spec)
    if match := _FIXED_POINT.fullmatch(spec):
        formatted = format_number(value, int(match["places"]))
        return concat(
            lit(match["currency"]),
            formatted if match["grouped"] else replace(formatted, lit(",")),
        )
    raise ConfigurationError(f"unsupported format {spec!r} for column {field.name!r}")
