"""One-way transformations of personal identifiers: masking, and hashing for audience matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from loadwright.functions.text import null_if_empty, strip_white_space

# Phone numbers with exactly this many digits are assumed to be North American numbers without a country code.
_NATIONAL_NUMBER_LENGTH = 10
_DEFAULT_COUNTRY_CODE = "1"


def normalise_identifier(text: Column) -> Column:
    """Lowercase and trim an email address or name, returning null if the result is empty."""
    return null_if_empty(strip_white_space(lower(text)))


def hash_identifier(text: Column) -> Column:
    """Return the SHA-256 hex digest of a normalised email address or name."""
    return sha2(normalise_identifier(text), 256)


def hash_phone(phone: Column) -> Column:
    """Return the SHA-256 hex digest of a phone number's digits, including country code, or null if it has no digits."""
    digits = null_if_empty(regexp_replace(phone, "[^0-9]+", ""))
    country_code = when(
        length(digits) == _NATIONAL_NUMBER_LENGTH, _DEFAULT_COUNTRY_CODE
    ).otherwise("")
    return sha2(concat(country_code, digits), 256)


def mask(text: Column) -> Column:
    """Mask uppercase letters with ``X``, other letters with ``x`` and digits with ``n``, in any Unicode script.

    Spark's built-in ``mask`` is much faster but only safe for ASCII: it leaves caseless letters, such as Chinese
    characters, unmasked.
    """
    masked = regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]", "x")
    masked = regexp_replace(masked, r"\p{Lu}", "X")
    masked = regexp_replace(masked, r"\p{Nd}", "n")
    return when(octet_length(text) == length(text), F.mask(text)).otherwise(masked)
