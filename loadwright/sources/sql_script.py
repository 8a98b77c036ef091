"""Run multi-statement SQL scripts, with variables for identifiers and bound parameters for values."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import ConfigurationError

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_QUOTED}|{_COMMENT}|[^;])+", re.S)
_BRACED_VARIABLE = r"\$\{(?P<braced>\w+)(?::-(?P<default>[^}]*))?\}"
_NAME = re.compile(r"[\w.]+")


def substitute_variables(script: str, variables: Mapping[str, str]) -> str:
    """Substitute ``$name``, ``${name}`` and ``${name:-default}`` placeholders.

    Longer names are matched first, so ``$table_name`` is not mistaken for ``$table``. Variables are interpolated
    into the SQL text and are therefore restricted to identifiers; pass values as bound parameters.
    """
    bare_name_pattern = (
        "|".join(map(re.escape, sorted(variables, key=len, reverse=True))) or "(?!)"
    )

    def resolve_variable(match: re.Match) -> str:
        name = match["braced"] or match["bare"]
        value = variables.get(name, match["default"])
        if value is None:
            raise ConfigurationError(f"variable {name!r} has no value and no default")
        if value and not _NAME.fullmatch(str(value)):
            raise ConfigurationError(
                f"variable {name!r} is no plain name; pass values as parameters"
            )
        return str(value)

    return re.sub(
        rf"{_BRACED_VARIABLE}|\$(?P<bare>{bare_name_pattern})", resolve_variable, script
    )


def split_statements(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons inside quotes and comments."""
    statements = [statement.strip() for statement in _STATEMENT.findall(script)]
    return [
        statement
        for statement in statements
        if re.sub(_COMMENT, "", statement, flags=re.S).strip()
    ]


def run_script(
    spark: SparkSession,
    script: str,
    variables: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> list[DataFrame]:
    """Run a script's statements in order and return their results. ``:name`` is a bound parameter.

    As usual in Spark, commands run eagerly, while queries read their tables only when the result is used.
    """
    statements = split_statements(substitute_variables(script, variables or {}))
    if not statements:
        raise ConfigurationError("the script holds no statement")
    return [
        spark.sql(statement, args=dict(parameters or {})) for statement in statements
    ]
