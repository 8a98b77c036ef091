"""General-purpose helpers for building Column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    isnan,
    lit,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

FLOATING_TYPES = (FloatType, DoubleType)


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Unlike in ``F.col``, dots do not access nested fields."""
    return col(quote_name(name))


def is_missing(field: StructField) -> Column:
    """Check whether the field's value is null or, for floating-point types, NaN."""
    value = column(field.name)
    return (
        value.isNull() | isnan(value)
        if isinstance(field.dataType, FLOATING_TYPES)
        else value.isNull()
    )


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null coalesced to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the non-empty names whose condition is true, in mapping order."""
    name_exprs = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*name_exprs).cast("array<string>"), "")


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]
