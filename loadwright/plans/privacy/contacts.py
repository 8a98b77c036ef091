"""Encryption and masking of PII columns in the contacts table.

The encryption key comes from the ``key`` argument or, for a job started from the command line, the environment
variable ``LOADWRIGHT_PROTECTION_KEY``. There is no default, and the key never appears in files, query plans or logs.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
)

from loadwright.functions.ciphers import (
    Cipher,
    FormatPreservingCipher,
    TokenCipher,
    is_encryptable,
)
from loadwright.functions.columns import column
from loadwright.operators.frames import drop_null_records
from loadwright.operators.protection import (
    build_coverage_report,
    mask_columns,
    resolve_column_domains,
    protect,
    resolve_protection_key,
)
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder


def column_protection(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    key: bytes | None = None,
    columns: Sequence[str] = ("ssn", "card", "phone", "passport"),
) -> DataFrame:
    """Write contacts to ``protected`` with ``columns`` encrypted as joinable tokens, then read back and decrypt."""
    output = resolve_output_folder(spark, output, "column_protection")
    contacts = read_table(spark, tables, "crm_contacts")
    cipher = TokenCipher(spark, resolve_protection_key(key))
    domains = resolve_column_domains(contacts, columns)
    observation = Observation()
    encryptable_count = sum(
        (count_if(is_encryptable(column(name))) for name in domains), lit(0)
    )
    observed_df = contacts.observe(observation, encryptable_count.alias("values"))
    protected_df = store(protect(observed_df, domains, cipher), f"{output}/protected")
    write_report(
        spark,
        output,
        protected_columns=len(domains),
        changed_values=observation.get["values"],
    )
    is_encrypted = is_encryptable(col("token")).alias("encrypted")
    return _decrypt_tokens(protected_df, domains, cipher).select(
        "contact_id", "column_name", is_encrypted, "token", "restored"
    )


def format_preserving_protection(
    spark: SparkSession,
    tables: str,
    *,
    key: bytes | None = None,
    columns: Sequence[str] = ("ssn", "card", "email"),
) -> DataFrame:
    """Encrypt identifiers into format-preserving tokens, for systems that validate formats, then decrypt them."""
    contacts = read_table(spark, tables, "crm_contacts")
    cipher = FormatPreservingCipher(resolve_protection_key(key))
    domains = resolve_column_domains(contacts, columns)
    tokens = _decrypt_tokens(
        protect(contacts.select("contact_id", *domains), domains, cipher),
        domains,
        cipher,
    )
    format_mask = col("token")
    for pattern, placeholder in (("[0-9]", "9"), ("[a-z]", "a"), ("[A-Z]", "A")):
        format_mask = regexp_replace(format_mask, pattern, placeholder)
    return tokens.select(
        "contact_id", "column_name", "token", format_mask.alias("shape"), "restored"
    )


def protection_coverage_report(
    spark: SparkSession,
    tables: str,
    *,
    key: bytes | None = None,
    columns: Sequence[str] = ("ssn", "card", "phone", "email", "note", "passport"),
) -> DataFrame:
    """Count the encryptable values per column and verify the encryption round trip for each value."""
    contacts = read_table(spark, tables, "crm_contacts")
    selected_df = contacts.select(
        [name for name in contacts.columns if name in columns]
    )
    return build_coverage_report(
        selected_df, columns, TokenCipher(spark, resolve_protection_key(key))
    )


def masked_contact_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = ("last_name", "email", "phone", "ssn", "card"),
) -> DataFrame:
    """Export contacts that have a customer ID for external use, with ``columns`` irreversibly masked."""
    output = resolve_output_folder(spark, output, "masked_contact_export")
    customers = drop_null_records(
        read_table(spark, tables, "crm_contacts"), ["customer_id"]
    )
    export_df = customers.select("contact_id", "customer_id", "country_code", *columns)
    return store(mask_columns(export_df, columns), f"{output}/export")


def _decrypt_tokens(
    protected_df: DataFrame, columns: Iterable[str], cipher: Cipher
) -> DataFrame:
    """Unpivot to one row per contact and protected column, with the ``token`` and its decrypted value."""
    token_structs = [
        struct(
            lit(name).alias("column_name"),
            column(name).alias("token"),
            cipher.decrypt(column(name), name).alias("restored"),
        )
        for name in columns
    ]
    return protected_df.select("contact_id", inline(array(*token_structs)))
