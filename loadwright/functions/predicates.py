"""Declarative conditions and filters, compiled to column expressions that support predicate pushdown.

A condition is one of::

    {"field": "age", "operator": "less_than", "value": 18}
    {"all": [condition, ...]}    {"any": [condition, ...]}    {"not": condition}
    {"sql": "net_premium <= gross_premium"}
"""

import logging
import operator
from collections.abc import Callable, Mapping
from datetime import datetime, time
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, minute, weekday

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import all_of, any_of
from loadwright.functions.times import timestamp_literal

logger = logging.getLogger(__name__)

Condition = Mapping[str, Any] | Column

_SATURDAY = 5
_BUSINESS_HOURS = (9, 16)
_DATE_LENGTH = len("yyyy-MM-dd")


def _minute_of_day(timestamp: Column) -> Column:
    return hour(timestamp) * 60 + minute(timestamp)


def _parse_clock_minutes(clock: str) -> int:
    parsed = time.fromisoformat(clock)
    return parsed.hour * 60 + parsed.minute


# Weekdays start at Monday = 0. Times of day are 'HH:MM', and bounds include the whole minute.
_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "equals": operator.eq,
    "not_equals": operator.ne,
    "greater_than": operator.gt,
    "less_than": operator.lt,
    "greater_equal": operator.ge,
    "less_equal": operator.le,
    "contains": lambda field, substring: field.cast("string").contains(str(substring)),
    "in": lambda field, values: field.isin(list(values)),
    "between": lambda field, bounds: field.between(*bounds),
    "like": lambda field, pattern: field.like(pattern),
    "not_null": lambda field, _: field.isNotNull(),
    "is_null": lambda field, _: field.isNull(),
    "weekday_in": lambda field, days: weekday(field).isin(list(days)),
    "weekend": lambda field, _: weekday(field) >= _SATURDAY,
    "business_hours": lambda field, _: hour(field).between(*_BUSINESS_HOURS),
    "time_after": lambda field, clock: _minute_of_day(field)
    >= _parse_clock_minutes(clock),
    "time_before": lambda field, clock: _minute_of_day(field)
    <= _parse_clock_minutes(clock),
    "time_between": lambda field, bounds: _minute_of_day(field).between(
        *map(_parse_clock_minutes, bounds)
    ),
}

# Alternative operator names used by CRM APIs and schedulers.
_OPERATOR_ALIASES = {
    "notEquals": "not_equals",
    "greaterThan": "greater_than",
    "lessThan": "less_than",
    "greaterThanOrEqual": "greater_equal",
    "lessThanOrEqual": "less_equal",
    "IN": "in",
    "exists": "not_null",
    "isNotNull": "not_null",
    "isNull": "is_null",
}


def compare(field: Column, op: str, value: Any = None) -> Column:
    """Compare ``field`` with ``value`` using a named operator. An unknown operator matches no rows."""
    op = _OPERATOR_ALIASES.get(op, op)
    if op not in _OPERATORS:
        logger.warning(
            "unknown comparison %r selects nothing; known are %s",
            op,
            sorted(_OPERATORS),
        )
        return lit(False)
    return _OPERATORS[op](
        field, timestamp_literal(value) if isinstance(value, datetime) else value
    )


def compile_condition(condition: Condition) -> Column:
    """Compile a condition to a boolean column. As in SQL, a comparison with null is never true."""
    if isinstance(condition, Column):
        return condition
    if "all" in condition:
        return all_of(map(compile_condition, condition["all"]))
    if "any" in condition:
        return any_of(map(compile_condition, condition["any"]))
    if "not" in condition:
        return ~compile_condition(condition["not"])
    if "sql" in condition:
        return expr(condition["sql"])
    if "field" in condition:
        _validate_setting_names(condition, "field", "operator", "value")
        return compare(
            col(condition["field"]),
            condition.get("operator", "equals"),
            condition.get("value"),
        )
    raise ConfigurationError(
        f"a condition needs one of field, all, any, not or sql: {condition!r}"
    )


def compile_filter(spec: Mapping[str, Any], date_field: str = "CreatedDate") -> Column:
    """Compile an export filter to a predicate.

    A ``date_range`` with both ``start_date`` and ``end_date`` selects rows whose ``date_field`` is strictly between
    them, and overrides any conditions. With ``day_bounds``, a date-only end is extended to that day's last
    millisecond. Otherwise the ``conditions`` are combined with ``logical_operator`` (AND, the default, or OR), and a
    string value longer than ``max_value_length`` is rejected. A filter with neither a date range nor conditions
    selects every row.
    """
    date_range = spec.get("date_range") or {}
    _validate_setting_names(
        spec, "date_range", "conditions", "logical_operator", "max_value_length"
    )
    _validate_setting_names(
        date_range, "date_field", "start_date", "end_date", "day_bounds"
    )
    start = date_range.get("start_date")
    end = date_range.get("end_date")
    if start and end:
        if date_range.get("day_bounds") and len(str(end)) == _DATE_LENGTH:
            end = f"{end} 23:59:59.999"
        field = col(date_range.get("date_field", date_field))
        return (field > timestamp_literal(start)) & (field < timestamp_literal(end))

    conditions = list(spec.get("conditions", ()))
    for condition in conditions:
        _validate_value_length(condition, spec.get("max_value_length"))
    combinator = {"AND": "all", "OR": "any"}.get(
        spec.get("logical_operator", "AND").upper()
    )
    if combinator is None:
        raise ConfigurationError(
            f"logical_operator must be AND or OR, not {spec['logical_operator']!r}"
        )
    return compile_condition({combinator: conditions}) if conditions else lit(True)


def _validate_setting_names(settings: Mapping[str, Any], *allowed_names: str) -> None:
    """Reject unknown settings, since a misspelt one would fall back to its default and silently select wrong rows."""
    if unknown := sorted(set(settings) - set(allowed_names)):
        raise ConfigurationError(
            f"unknown settings {unknown}; known are {list(allowed_names)}"
        )


def _validate_value_length(condition: Condition, max_length: int | None) -> None:
    """Reject a string value longer than ``max_length``, since truncating it would select different rows."""
    value = condition.get("value") if isinstance(condition, Mapping) else None
    if max_length is not None and isinstance(value, str) and len(value) > max_length:
        raise ConfigurationError(
            f"the value for {condition.get('field')} has more than {max_length} characters"
        )
