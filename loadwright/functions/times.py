"""Date and timestamp functions.

Naive timestamps are treated as UTC. These expressions never convert them through the session time zone, where a DST
transition can skip an hour. Timezone-aware timestamps are read as local time in the session time zone.
"""

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    floor,
    hour,
    lit,
    lpad,
    minute,
    second,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from loadwright.errors import ConfigurationError
from loadwright.functions.text import is_full_match

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps strftime date directives to Spark datetime patterns.
_DATE_DIRECTIVES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%m": "MM",
    "%d": "dd",
    "%j": "DDD",
    "%b": "MMM",
    "%B": "MMMM",
    "%a": "EEE",
    "%A": "EEEE",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(moment: datetime | date | str) -> Column:
    """Return a UTC timestamp literal. A plain ``F.lit`` would shift it by the system time zone."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(str(moment)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal, negative if ``end`` is earlier."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_millis(moment: Column) -> Column:
    """Return whole milliseconds since the Unix epoch."""
    return floor(seconds_between(timestamp_literal("1970-01-01"), moment) * 1000).cast(
        "bigint"
    )


def strftime(moment: Column, pattern: str) -> Column:
    """A date or time as text, by a pattern such as ``%m/%d/%Y %I:%M:%S %p``; fractions are cut."""
    moment = moment.cast("timestamp_ntz")
    return concat(
        *(
            _format_time_token(moment, token)
            for token in re.findall(r"%.?|[^%]+", pattern)
        )
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(is_full_match(text, _ISO_DATE), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return when(
        is_full_match(text, f"{_ISO_DATE}(?: {_ISO_CLOCK})?"),
        text.try_cast("timestamp_ntz"),
    )


def format_date_folder(moment: Column) -> Column:
    """Format a date or timestamp as a ``yyyy/MM/dd`` folder path."""
    return date_format(moment.cast("date"), "yyyy/MM/dd")


def format_run_folder(started_at: datetime) -> str:
    """The name of the folder that holds one run's files, such as ``run_dt=20240701-0000``."""
    return f"run_dt={started_at:%Y%m%d-%H%M}"


def _format_time_token(moment: Column, token: str) -> Column:
    if not token.startswith("%"):
        return lit(token)
    if token in _DATE_DIRECTIVES:
        return date_format(moment.cast("date"), _DATE_DIRECTIVES[token])
    match token:
        case "%H":
            return _pad_two_digits(hour(moment))
        case "%I":
            return _pad_two_digits((hour(moment) + 11) % 12 + 1)
        case "%M":
            return _pad_two_digits(minute(moment))
        case "%S":
            return _pad_two_digits(second(moment))
        case "%p":
            return when(hour(moment) < 12, "AM").when(hour(moment) >= 12, "PM")
        case "%%":
            return lit("%")
    raise ConfigurationError(f"unsupported time directive {token!r}")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
