"""Exceptions for expected job failures, so a scheduler can distinguish them from crashes."""

from collections.abc import Collection


class LoadwrightError(Exception):
    """Base class for all Loadwright exceptions."""


class ConfigurationError(LoadwrightError, ValueError):
    """A parameter or setting is missing or invalid."""


class CheckFailed(LoadwrightError):
    """The data failed a validation rule that the caller asked to enforce."""


class TableStateError(LoadwrightError):
    """A table unexpectedly exists, or a required table is missing."""


class DeliveryError(LoadwrightError):
    """Data could not be delivered to its destination."""


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ConfigurationError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ConfigurationError(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )


def describe_error(error: BaseException) -> str:
    """Format an exception as a single non-empty line of valid UTF-8 for a result column or report."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}".encode("utf-8", "replace").decode()
