"""Column expressions for checksums, base64 encoding and gzip decompression."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    base64,
    lit,
    md5,
    octet_length,
    replace,
    sha1,
    sha2,
    unhex,
)
from pyspark.sql.types import BinaryType

from loadwright.errors import ConfigurationError
from loadwright.functions.text import is_full_match


def checksum(content: Column, algorithm: str = "sha256") -> Column:
    """Return the ``md5``, ``sha1`` or ``sha256`` digest of ``content`` as lowercase hex."""
    match algorithm.lower():
        case "md5":
            return md5(content)
        case "sha1":
            return sha1(content)
        case "sha256":
            return sha2(content, 256)
    raise ConfigurationError(f"unknown checksum algorithm {algorithm!r}")


def encode_base64(content: Column) -> Column:
    """Encode ``content`` as padded, single-line base64. Spark's ``base64`` wraps lines at 76 characters."""
    return replace(base64(content), lit("\r\n"))


def base64_md5(content: Column) -> Column:
    """Return the base64-encoded MD5 digest of ``content``, as reported by object stores."""
    return encode_base64(unhex(md5(content)))


def is_base64(text: Column) -> Column:
    """Check whether ``text`` is standard, padded base64."""
    return (octet_length(text) % 4 == 0) & is_full_match(text, "[A-Za-z0-9+/]*+={0,2}")


def gunzip(content: Column) -> Column:
    """Decompress a gzip stream, returning null if it is corrupt or truncated."""
    return arrow_udf(_gunzip_batch, BinaryType())(content)


def _gunzip_batch(contents: pa.Array) -> pa.Array:
    return pa.array(map(_gunzip_value, contents.to_pylist()), pa.binary())


def _gunzip_value(content: bytes | None) -> bytes | None:
    try:
        return None if content is None else gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None
