"""Deterministic, reversible tokenisation of string columns.

Within a domain (such as ``ssn``), equal values produce equal tokens, so encrypted columns still work as join and
grouping keys. Tokens from different domains are unrelated. Values with fewer than two ASCII alphanumeric characters
are treated as non-sensitive and pass through unchanged.
"""

import hashlib
import hmac
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    arrow_udf,
    concat,
    lit,
    sha2,
    substring,
    unbase64,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from loadwright.errors import ConfigurationError
from loadwright.functions.binary import encode_base64
from loadwright.functions.buffers import to_byte_buffers, to_string_array
from loadwright.functions.columns import is_true

MIN_KEY_BYTES = 16

_NONCE_BYTES = 12
_HMAC_BLOCK_BYTES = 64
_FEISTEL_ROUNDS = 10


class Cipher(Protocol):
    """Interface for encrypting and decrypting string columns."""

    def encrypt(self, value: Column, domain: str) -> Column:
        """Encrypt each value into a token."""

    def decrypt(self, token: Column, domain: str) -> Column:
        """Decrypt each token to its original value."""


def is_encryptable(text: Column) -> Column:
    """Check whether ``text`` contains at least two ASCII alphanumeric characters; false for null."""
    return is_true(text.rlike("[a-zA-Z0-9][^a-zA-Z0-9]*+[a-zA-Z0-9]"))


class TokenCipher:
    """AES-256-GCM cipher with an SIV-style nonce derived from an HMAC of the value. Tokens are base64-encoded.

    Keys are passed to executors through a scalar subquery, because literals would leak into every query plan
    and event log. Decryption raises an error if the key is wrong or the token has been tampered with.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        nonce_key = _derive_key(key, "nonce").ljust(_HMAC_BLOCK_BYTES, b"\0")
        keys = {
            "cipher": _derive_key(key, "cipher"),
            "inner_pad": bytes(byte ^ 0x36 for byte in nonce_key),
            "outer_pad": bytes(byte ^ 0x5C for byte in nonce_key),
        }
        self._keys = spark.createDataFrame(pa.table({"keys": [keys]})).scalar()

    def encrypt(self, value: Column, domain: str) -> Column:
        """Encrypt each value into a token."""
        plaintext = value.cast("binary")
        aad = _domain_tag(domain)
        inner_hash = unhex(sha2(concat(self._keys["inner_pad"], aad, plaintext), 256))
        nonce = substring(
            unhex(sha2(concat(self._keys["outer_pad"], inner_hash), 256)),
            1,
            _NONCE_BYTES,
        )
        ciphertext = aes_encrypt(
            plaintext, self._keys["cipher"], lit("GCM"), lit("NONE"), nonce, aad
        )
        return when(is_encryptable(value), encode_base64(ciphertext)).otherwise(value)

    def decrypt(self, token: Column, domain: str) -> Column:
        """Decrypt each token to its original value."""
        ciphertext = unbase64(token)
        plaintext = aes_decrypt(
            ciphertext,
            self._keys["cipher"],
            lit("GCM"),
            lit("NONE"),
            _domain_tag(domain),
        )
        return when(is_encryptable(token), plaintext.cast("string")).otherwise(token)


class FormatPreservingCipher:
    """Cipher that maps ASCII digits to digits and letters to letters of the same case, leaving the rest unchanged.

    This is an alternating Feistel network with character-wise addition, as in Bellare, Rogaway and Spies, "The
    FFX Mode of Operation for Format-Preserving Encryption" (2010), with keyed SHAKE-256 as its pseudorandom
    function. It is not the NIST FF1 profile and, like any such cipher, its strength is limited by the input length.
    """

    def __init__(self, key: bytes):
        self._key = _derive_key(key, "format")

    def encrypt(self, value: Column, domain: str) -> Column:
        """Encrypt each value into a token."""
        return self._permute(value, domain, 1)

    def decrypt(self, token: Column, domain: str) -> Column:
        """Decrypt each token to its original value."""
        return self._permute(token, domain, -1)

    def _permute(self, text: Column, domain: str, direction: int) -> Column:
        key = _derive_key(self._key, domain)

        def format_preserving(texts: pa.Array) -> pa.Array:
            return _apply_feistel(texts, key, direction)

        return arrow_udf(format_preserving, StringType())(text)


def _derive_key(key: bytes, purpose: str) -> bytes:
    if len(key) < MIN_KEY_BYTES:
        raise ConfigurationError(
            f"a protection key needs at least {MIN_KEY_BYTES} bytes"
        )
    return hmac.digest(key, purpose.encode(), "sha256")


def _domain_tag(domain: str) -> Column:
    return lit(hashlib.sha256(domain.encode()).digest()[:8])


def _apply_feistel(texts: pa.Array, key: bytes, direction: int) -> pa.Array:
    """Apply the Feistel network to a batch's ASCII alphanumerics. ``direction`` is 1 to encrypt or -1 to decrypt."""
    base_by_byte = np.zeros(256, np.uint8)
    radix_by_byte = np.zeros(256, np.uint8)
    for base, radix in ((ord("0"), 10), (ord("A"), 26), (ord("a"), 26)):
        base_by_byte[base : base + radix], radix_by_byte[base : base + radix] = (
            base,
            radix,
        )

    data, offsets = to_byte_buffers(texts)
    positions = np.flatnonzero(radix_by_byte[data])
    counts = np.diff(np.searchsorted(positions, offsets))
    positions = positions[np.repeat(counts >= 2, counts)]
    counts = counts[counts >= 2]
    ends = np.cumsum(counts)
    starts = ends - counts
    in_left_half = np.arange(len(positions)) < np.repeat(starts + counts // 2, counts)
    halves = (in_left_half, counts // 2), (~in_left_half, counts - counts // 2)

    symbols = data[positions]
    base = base_by_byte[symbols]
    radix = radix_by_byte[symbols]
    for round_index in range(_FEISTEL_ROUNDS)[::direction]:
        is_active, widths = halves[round_index % 2]
        # Mask the active half down to its character classes so encryption and decryption derive the same shifts.
        prf_input, prefix = np.where(is_active, base, symbols).tobytes(), key + bytes(
            [round_index]
        )
        spans = zip(starts.tolist(), ends.tolist(), (4 * widths).tolist())
        keystream = b"".join(
            hashlib.shake_256(prefix + prf_input[a:b]).digest(length)
            for a, b, length in spans
        )
        shifts = direction * np.frombuffer(keystream, "<u4").astype(np.int64)
        symbols[is_active] = (
            base[is_active]
            + (symbols[is_active] - base[is_active] + shifts) % radix[is_active]
        )

    data = data.copy()
    data[positions] = symbols
    return pc.if_else(
        texts.is_valid(), to_string_array(data, offsets), pa.scalar(None, pa.string())
    )
