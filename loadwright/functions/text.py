"""Column functions for cleaning, escaping and chunking text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    instr,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    translate,
    when,
)

from loadwright.errors import ConfigurationError

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# No escape sequence ends in a backslash, so sequential replacement is lossless in both directions.
_LINE_BREAK_ESCAPES = (("\\", r"\x5c"), ("\n", r"\n"), ("\r", r"\r"))


def escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def is_full_match(text: Column, regex: str) -> Column:
    """Check whether all of ``text`` matches ``regex``. Unlike ``$``, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{regex})\z")


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def extract_first_group(text: Column, regex: str) -> Column:
    """Return capture group 1 of the first match, or null (not an empty string) if nothing matches."""
    return when(text.rlike(regex), regexp_extract(text, regex, 1))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def strip_control(text: Column) -> Column:
    """Remove control characters 0 to 31, except tab, LF and CR. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[\x00-\x08\x0B\x0C\x0E-\x1F]+", "")


def ascii_printable(text: Column) -> Column:
    """Keep only printable ASCII characters, tab, LF and CR. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"[^\x20-\x7E\t\n\r]+", "")


def flatten_line_breaks(text: Column) -> Column:
    """Replace each CR or LF with a space."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def escape_line_breaks(text: Column) -> Column:
    """Escape line breaks and backslashes. ``unescape_line_breaks`` restores the exact original."""
    for plain, escaped in _LINE_BREAK_ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape_line_breaks(text: Column) -> Column:
    """Restore text escaped by ``escape_line_breaks``."""
    for plain, escaped in reversed(_LINE_BREAK_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def extract_fenced_block(text: Column, language: str) -> Column:
    """Extract the text between the first ``language`` code fence and the last fence after it.

    An unclosed block runs to the end, and text without an opening fence is returned unchanged.
    """
    opening_fence = "```" + language
    start = instr(text, opening_fence)
    rest = substr(text, start + len(opening_fence))
    block = when(
        rest.contains("```"), regexp_extract(rest, r"(?s)\A(.*)```", 1)
    ).otherwise(rest)
    return when(start > 0, block).otherwise(text)


def chunks(text: Column, min_length: int = 512, max_length: int = 2000) -> Column:
    """Split ``text`` into an array of chunks that concatenate back to it. Null or empty text gives an empty array.

    Each chunk has at most ``max_length`` code points, and all but the last have at least ``min_length``. Chunks end
    at the last whitespace within those limits, and split a word only if there is none.
    """
    if not 1 <= min_length <= max_length:
        raise ConfigurationError("chunk lengths need 1 <= min_length <= max_length")
    final_chunk = rf".{{1,{max_length}}}+\z"
    whitespace_split = rf".{{{min_length - 1},{max_length - 1}}}[ \t\r\n]"
    hard_split = rf".{{{max_length}}}"
    pattern = f"(?s){final_chunk}|{whitespace_split}|{hard_split}"
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
