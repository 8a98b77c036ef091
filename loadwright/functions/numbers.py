"""Column expressions for number formatting and monetary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    isnan,
    java_method,
    length,
    lit,
    overlay,
    repeat,
    replace,
    rpad,
    substring_index,
    when,
)

from loadwright.functions.columns import bind

_INFINITY = float("inf")

# Decimals with up to this many significant digits round-trip through a double without loss.
_SAFE_DIGITS = 15
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def finite_or_null(number: Column) -> Column:
    """Cast ``number`` to double, replacing NaN and infinities with null."""
    value = number.cast("double")
    return when(F.abs(value) < _INFINITY, value)


def price_to_micros(price: Column) -> Column:
    """Convert a price to micros, rounding half away from zero; return 0 for null, non-finite or 64-bit overflow.

    Uses decimal arithmetic, so 900.1 converts to exactly 900100000.
    """
    return coalesce(
        (price.try_cast("decimal(19,6)") * 1_000_000).try_cast("bigint"), lit(0)
    )


def plain_decimal_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, with a decimal point and no exponent.

    NaN becomes null, positive and negative zero become ``0.0``, and infinities become ``inf`` and ``-inf``.
    """
    text = number.cast("string")
    return (
        when(number.isNull() | isnan(number), None)
        .when(number == 0, "0.0")
        .when(number == _INFINITY, "inf")
        .when(number == -_INFINITY, "-inf")
        .when(~text.contains("E") & (length(text) <= _SAFE_DIGITS + 1), text)
        .otherwise(
            concat(
                when(number < 0, "-").otherwise(""),
                bind(_format_shortest(F.abs(number)), _expand_scientific_notation),
            )
        )
    )


def _format_shortest(magnitude: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Java versions before 19 print redundant digits for some doubles. Jackson does not, but always prints at least two.
    """
    one_digit = format_string("%.0E", magnitude)
    jackson_text = java_method(
        lit(_NUMBER_FORMATTER_CLASS), lit("toString"), magnitude, lit(True)
    )
    return when(one_digit.cast("double") == magnitude, one_digit).otherwise(
        jackson_text
    )


def _expand_scientific_notation(text: Column) -> Column:
    digits = replace(substring_index(text, "E", 1), lit("."))
    point_position = substring_index(text, "E", -1).cast("int") + 1
    return (
        when(~text.contains("E"), text)
        .when(
            point_position <= 0,
            concat(lit("0."), repeat(lit("0"), -point_position), digits),
        )
        .when(
            point_position >= length(digits),
            concat(rpad(digits, point_position, "0"), lit(".0")),
        )
        .otherwise(overlay(digits, lit("."), point_position + 1, 0))
    )
