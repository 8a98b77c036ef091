"""Column functions for object keys and file names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from loadwright.functions.columns import any_of
from loadwright.functions.text import is_full_match, escape_regex

# Matches {group}, [group] or date tokens. Date tokens cannot adjoin a letter, so the 'mm' in 'summary' stays literal.
_TEMPLATE_WILDCARD = re.compile(
    r"\{[^}]*\}|\[[^\]]*\]|(?<![^\W\d_])(?:YYYY|MM|DD|HH|yyyy|mm|dd|hh)+(?![^\W\d_])"
)
_GLOB_TOKEN = re.compile(r"[*?]|\[!?[^\]]+\]|\[|[^*?\[]+")
_SAFE_CHARACTERS = "A-Za-z0-9._-"


def file_name(key: Column) -> Column:
    """Return the text after the last ``/``, or the whole key if it has no slash."""
    return substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the key up to and including its last ``/``, or an empty string if it has no slash."""
    return left(key, length(key) - length(file_name(key)))


def has_suffix(
    key: Column, suffixes: Iterable[str], ignore_case: bool = False
) -> Column:
    """Check whether the key ends with any of ``suffixes``."""
    if ignore_case:
        return any_of(
            key.rlike(rf"(?i){escape_regex(suffix)}\z") for suffix in suffixes
        )
    return any_of(key.endswith(suffix) for suffix in suffixes)


def replace_suffix(key: Column, suffix: str) -> Column:
    """Replace the key's final extension with ``suffix``."""
    return concat(regexp_replace(key, r"\.[^./]*\z", ""), lit(suffix))


def matches_glob(key: Column, pattern: str) -> Column:
    """Check whether the whole key matches a glob of ``*``, ``?`` and ``[set]``; ``*`` also matches slashes."""
    if "?" not in pattern and "[" not in pattern:
        return _matches_with_wildcards(key, pattern.split("*"))
    return is_full_match(
        key, "(?s)" + "".join(map(_glob_token_to_regex, _GLOB_TOKEN.findall(pattern)))
    )


def matches_template(key: Column, template: str) -> Column:
    """Check whether the whole key matches a template such as ``feeds/{day}/summary_YYYYMMDD_[n].csv``."""
    return _matches_with_wildcards(key, _TEMPLATE_WILDCARD.split(template))


def sanitise_folder_name(value: Column) -> Column:
    """Convert any string to a safe folder name.

    Safe names are unchanged. Others are sanitised, truncated and given a hash suffix to avoid collisions.
    """
    safe_prefix = regexp_replace(left(value, lit(60)), f"[^{_SAFE_CHARACTERS}]", "_")
    hashed_name = concat(safe_prefix, lit("~"), left(sha2(value, 256), lit(16)))
    return when(
        is_full_match(value, f"(?!_)[{_SAFE_CHARACTERS}]{{1,100}}"), value
    ).otherwise(hashed_name)


def _matches_with_wildcards(key: Column, literals: list[str]) -> Column:
    """Match the key against ``literals`` separated by wildcards.

    Uses LIKE rather than a regex, because Spark pushes a literal prefix down to the scan.
    """
    pattern = "%".join(re.sub(r"[\\%_]", r"\\\g<0>", literal) for literal in literals)
    return (
        key.startswith(literals[0]) & key.like(pattern)
        if literals[0]
        else key.like(pattern)
    )


def _glob_token_to_regex(token: str) -> str:
    if token in ("*", "?"):
        return {"*": ".*", "?": "."}[token]
    if token.startswith("[") and token.endswith("]") and token != "[!]":
        members = re.sub(r"[\\\[&^]", r"\\\g<0>", token[1:-1])
        return f"[^{members[1:]}]" if members.startswith("!") else f"[{members}]"
    return escape_regex(token)
