"""Tasks that transform and publish data for downstream consumers."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.errors import ConfigurationError, require_choice
from loadwright.functions.ciphers import FormatPreservingCipher, TokenCipher
from loadwright.functions.predicates import compile_filter
from loadwright.functions.templates import render_template
from loadwright.functions.times import format_run_folder, utc_now
from loadwright.operators.documents import rows_to_documents
from loadwright.operators.frames import (
    create_local_df,
    create_counts_df,
    extract_fields,
)
from loadwright.operators.joins import diff_by_key
from loadwright.operators.protection import (
    ProtectedColumns,
    mask_columns,
    protect,
    resolve_protection_key,
    unprotect,
)
from loadwright.sources.datasets import (
    Source,
    read_configured_source,
    store,
    write_dataset,
)
from loadwright.sources.extracts import PublishedSource
from loadwright.sources.versioned import VersionedTable


def export(
    spark: SparkSession,
    *,
    source: Source,
    target: str,
    file_format: str = "parquet",
    compression: str | None = None,
    fields: Sequence[str] | None = None,
    selection: Mapping[str, Any] | None = None,
    drop_prefixes: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "create",
) -> DataFrame:
    """Export a source's ``fields`` to files. ``selection`` filters rows by date range or by conditions."""
    df = extract_fields(
        read_configured_source(spark, source),
        fields,
        compile_filter(selection or {}),
        drop_prefixes,
    )
    count = write_dataset(
        df,
        target,
        file_format,
        mode=mode,
        compression=compression,
        partition_by=partition_by,
    )
    return create_counts_df(spark, exported_rows=count)


def rows_to_text(
    spark: SparkSession,
    *,
    source: Source,
    stage: str,
    key: str,
    descriptions: Mapping[str, str] | None = None,
    template: str | None = None,
    metadata: Mapping[str, str] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Render each row as a text document and write the documents to the staging folder.

    Uses ``template`` if given; otherwise each line is labelled from ``descriptions`` or with the column name.
    """
    df = read_configured_source(spark, source)
    text = render_template(template, df.schema) if template else None
    labels = descriptions or {name: name for name in df.columns}
    documents = rows_to_documents(df, key, labels, metadata or {}, text)
    return store(documents, f"{stage}/{format_run_folder(as_of or utc_now())}")


def protect_columns(
    spark: SparkSession,
    *,
    source: Source,
    target: str,
    columns: ProtectedColumns,
    method: str = "token",
    reverse: bool = False,
) -> DataFrame:
    """Copy a source to Parquet with the given columns tokenized, encrypted or masked.

    ``method`` is ``token``, ``format`` (format-preserving encryption) or ``mask``. ``reverse`` restores the
    original values and is not supported for ``mask``.
    """
    require_choice("method", method, ("token", "format", "mask"))
    df = read_configured_source(spark, source)
    if method != "mask":
        cipher = (
            TokenCipher(spark, resolve_protection_key())
            if method == "token"
            else FormatPreservingCipher(resolve_protection_key())
        )
        output_df = (unprotect if reverse else protect)(df, columns, cipher)
    elif reverse:
        raise ConfigurationError("a mask cannot be reversed")
    else:
        output_df = mask_columns(df, columns)
    return create_counts_df(spark, written_rows=write_dataset(output_df, target))


def publish_extract(
    spark: SparkSession,
    *,
    inputs: Sequence[str],
    target: str,
    mode: str = "publish",
    keys: Sequence[str] = (),
    max_file_bytes: int | None = None,
) -> DataFrame:
    """Apply Parquet files to a reporting data source in publish, append, upsert or delete mode.

    Returns one row per input with an ``applied`` flag.
    """
    delivery = PublishedSource(spark, target, keys).deliver_files(
        inputs, mode, max_file_bytes
    )
    inputs_df = create_local_df(spark, zip(inputs), "input string")
    return inputs_df.withColumn("applied", ~col("input").isin(delivery.failed))


def write_key_delta(
    spark: SparkSession,
    *,
    current: Source,
    previous: Source,
    keys: Sequence[str],
    target: str,
) -> DataFrame:
    """Write rows with added keys to ``target/add`` and rows with removed keys to ``target/remove``, as CSV."""
    added_df, removed_df = diff_by_key(
        read_configured_source(spark, current),
        read_configured_source(spark, previous),
        keys,
    )
    return create_counts_df(
        spark,
        add_rows=write_dataset(added_df, f"{target}/add", "csv"),
        remove_rows=write_dataset(removed_df, f"{target}/remove", "csv"),
    )


def compact_table(spark: SparkSession, *, table: str) -> DataFrame:
    """Compact a versioned table's changes into a snapshot and return the superseded folders."""
    versioned_table = VersionedTable(spark, table)
    versioned_table.compact()
    return create_local_df(
        spark,
        [[folder] for folder in versioned_table.superseded_folders()],
        "superseded_folder string",
    )
