"""Encryption and masking of sensitive columns. Listed columns that are not in the table are skipped."""

import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_if, lit, try_divide, when
from pyspark.sql.types import StructField

from loadwright.errors import ConfigurationError
from loadwright.functions.ciphers import Cipher, is_encryptable
from loadwright.functions.columns import column
from loadwright.functions.identifiers import mask
from loadwright.operators.frames import create_local_df, evaluate_once
from loadwright.operators.schemas import aggregate_per_column

logger = logging.getLogger(__name__)

KEY_ENV_VAR = "LOADWRIGHT_PROTECTION_KEY"

# Column names, or a mapping of column name to encryption domain when differently named columns must stay joinable.
ProtectedColumns = Sequence[str] | Mapping[str, str]

_COVERAGE_SCHEMA = (
    "column_name string, found boolean, total_rows bigint, encryptable_rows bigint, non_encryptable_rows bigint,"
    " encryptable_percentage double, roundtrip_failures bigint"
)


def resolve_protection_key(key: bytes | None = None) -> bytes:
    """Return ``key`` if provided, otherwise read it from the environment. There is no default key."""
    if key is None and KEY_ENV_VAR not in os.environ:
        raise ConfigurationError(f"pass a key, or set {KEY_ENV_VAR}")
    return os.environ[KEY_ENV_VAR].encode() if key is None else key


def resolve_column_domains(df: DataFrame, columns: ProtectedColumns) -> dict[str, str]:
    """Return the encryption domain of each listed column that exists in ``df``."""
    domains = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    if missing_columns := [name for name in domains if name not in df.columns]:
        logger.warning("the table has no columns %s to protect", missing_columns)
    return {
        name: domain for name, domain in domains.items() if name not in missing_columns
    }


def protect(df: DataFrame, columns: ProtectedColumns, cipher: Cipher) -> DataFrame:
    """Replace the values in ``columns`` with encrypted tokens."""
    domains = resolve_column_domains(df, columns)
    return df.withColumns(
        {
            name: cipher.encrypt(column(name).cast("string"), domains[name])
            for name in domains
        }
    )


def unprotect(df: DataFrame, columns: ProtectedColumns, cipher: Cipher) -> DataFrame:
    """Decrypt columns that were encrypted by ``protect``."""
    domains = resolve_column_domains(df, columns)
    return df.withColumns(
        {name: cipher.decrypt(column(name), domains[name]) for name in domains}
    )


def mask_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Irreversibly mask the letters and digits in ``columns``."""
    return df.withColumns(
        {
            name: mask(column(name).cast("string"))
            for name in resolve_column_domains(df, columns)
        }
    )


def build_coverage_report(
    df: DataFrame, columns: ProtectedColumns, cipher: Cipher
) -> DataFrame:
    """Count the encryptable values and encrypt/decrypt round-trip failures in each column."""
    domains = resolve_column_domains(df, columns)
    missing_column_rows = [
        (name, False, *[None] * 5) for name in columns if name not in domains
    ]
    report_df = create_local_df(df.sparkSession, missing_column_rows, _COVERAGE_SCHEMA)
    if not domains:
        return report_df

    text_df = df.select([column(name).cast("string").alias(name) for name in domains])
    tokens = {
        f"_token_{name}": cipher.encrypt(column(name), domain)
        for name, domain in domains.items()
    }

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = column(field.name)
        token = column(f"_token_{field.name}")
        row_count = count("*")
        encryptable_count = count_if(is_encryptable(value))
        decrypted = when(
            is_encryptable(value), cipher.decrypt(token, domains[field.name])
        ).otherwise(token)
        return {
            "found": lit(True),
            "total_rows": row_count,
            "encryptable_rows": encryptable_count,
            "non_encryptable_rows": row_count - encryptable_count,
            "encryptable_percentage": coalesce(
                try_divide(encryptable_count * 100, row_count), lit(0.0)
            ),
            "roundtrip_failures": count(when(~decrypted.eqNullSafe(value), 1)),
        }

    return aggregate_per_column(
        evaluate_once(text_df, **tokens), text_df.schema.fields, build_aggregates
    ).unionByName(report_df)
