"""Export files as zip or tar archives for exchange with partners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loadwright.errors import DeliveryError
from loadwright.functions.binary import checksum
from loadwright.functions.paths import matches_glob
from loadwright.operators.bundles import (
    DEFAULT_BUNDLE_BYTES,
    pack,
    unpack,
    with_bundle_numbers,
)
from loadwright.operators.joins import lookup_side
from loadwright.operators.listings import filter_by_bucket
from loadwright.sources import filesystem
from loadwright.sources.datasets import store
from loadwright.sources.objects import list_folder, write_objects
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder


def bucket_bundle_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "reports",
    pattern: str = "*",
    bundle_format: str = "zip",
    bundle_bytes: int = DEFAULT_BUNDLE_BYTES,
) -> DataFrame:
    """Pack a bucket's files into size-limited zip or tar archives under ``bundles`` and return their ``index``.

    The index is built by unpacking the written archives. A missing file or checksum mismatch raises ``DeliveryError``.
    """
    output = resolve_output_folder(spark, output, "bucket_bundle_export")
    key = col("object_key")
    body = col("body")
    folder = f"{output}/bundles"
    files = filter_by_bucket(read_table(spark, tables, "stored_objects"), bucket)
    files = files.where(
        matches_glob(key, pattern) & ~key.endswith("/") & body.isNotNull()
    )
    filesystem.set_aside(spark, folder)
    assignments = with_bundle_numbers(
        files.select(key, length(body).alias("size_bytes")), bundle_bytes, bundle_format
    )
    assigned_files = files.join(
        lookup_side(assignments.drop("size_bytes")), "object_key"
    )
    bundle_count = write_objects(pack(assigned_files, bundle_format), folder)
    filesystem.write_json(
        spark,
        f"{folder}/manifest.json",
        {"bundles": bundle_count, "format": bundle_format},
    )

    unpacked = unpack(list_folder(spark, folder)).select(
        key,
        col("archive_key").alias("bundle"),
        "size_bytes",
        checksum(body).alias("sha256"),
    )
    comparison = unpacked.join(
        files.select(key, checksum(body).alias("expected")), "object_key", "full"
    )
    checksum_matches = col("sha256").isNotNull() & col("sha256").eqNullSafe(
        col("expected")
    )
    index = store(
        comparison.select(*unpacked.columns, checksum_matches.alias("intact")),
        f"{output}/index",
    )
    if not index.where(~col("intact")).isEmpty():
        raise DeliveryError(
            f"the bundles in {folder} differ from their source; see {output}/index"
        )
    return index.drop("intact")
