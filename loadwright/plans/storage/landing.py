"""Ingest files into the raw bucket's landing zone and archive them before the next load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit

from loadwright.functions.binary import checksum
from loadwright.functions.times import format_run_folder
from loadwright.operators.landing_zone import (
    ARCHIVE_PREFIX,
    LANDING_PREFIX,
    flatten_listing,
    plan_landing,
    apply_moves_to_listing,
    plan_archive_moves,
)
from loadwright.operators.listings import filter_by_bucket
from loadwright.plans import AS_OF
from loadwright.sources.datasets import store
from loadwright.sources.objects import (
    raise_on_transfer_errors,
    move_files,
    walk_folder,
    with_bodies,
    write_objects,
)
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder

RAW_BUCKET = "raw"

_UNSAFE_SEGMENT_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


def mainframe_file_landing(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "mainframe",
    pick: str = "oldest",
) -> DataFrame:
    """Select the next file to ingest per mainframe feed, unless the feed is busy or complete or the file is empty.

    The object listing after the planned moves is written to ``listing``, without object bodies.
    """
    output = resolve_output_folder(spark, output, "mainframe_file_landing")
    objects = read_table(spark, tables, "stored_objects").drop("body")
    plan = checkpoint(
        plan_landing(
            filter_by_bucket(objects, bucket),
            filter_by_bucket(objects, RAW_BUCKET),
            pick,
        )
    )
    moves = plan.where(col("target_key").isNotNull()).withColumnRenamed(
        "target_key", "new_key"
    )
    store(
        apply_moves_to_listing(objects, moves, bucket, RAW_BUCKET), f"{output}/listing"
    )
    return plan


def landing_rotation(
    spark: SparkSession, tables: str, output: str | None = None, *, archive: bool = True
) -> DataFrame:
    """Plan moving all landing zone files to the archive folder. The plan is empty if ``archive`` is false.

    The object listing after the planned moves is written to ``listing``, without object bodies.
    """
    output = resolve_output_folder(spark, output, "landing_rotation")
    objects = read_table(spark, tables, "stored_objects").drop("body")
    moves = plan_archive_moves(filter_by_bucket(objects, RAW_BUCKET)).where(
        lit(archive)
    )
    store(
        apply_moves_to_listing(objects, moves, RAW_BUCKET, RAW_BUCKET),
        f"{output}/listing",
    )
    return moves


def landing_delivery_cycle(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    buckets: Sequence[str] = ("remote", "reports", "stage"),
    feed: str = "feed",
    archive: bool = True,
) -> DataFrame:
    """Write each bucket's objects to ``landing/FEED`` in turn, then read back every file's path, size and checksum.

    If ``archive`` is true, existing files are moved to ``landing/archive/FEED`` before each delivery; an archived file
    with the same name is moved aside. Objects with no body, or whose key is not a plain relative path, are skipped.
    """
    output = resolve_output_folder(spark, output, "landing_delivery_cycle")
    key = col("object_key")
    landing_dir = f"{LANDING_PREFIX}{feed}/"
    archive_dir = f"{ARCHIVE_PREFIX}{feed}/"
    objects = read_table(spark, tables, "stored_objects").where(
        ~key.rlike(_UNSAFE_SEGMENT_PATTERN)
    )
    for bucket in buckets:
        if archive:
            key_columns = {
                "object_key": concat(lit(landing_dir), key),
                "new_key": concat(lit(archive_dir), key),
            }
            moves = walk_folder(spark, f"{output}/{landing_dir}").withColumns(
                key_columns
            )
            raise_on_transfer_errors(move_files(moves, output, output, supersede=True))
        write_objects(filter_by_bucket(objects, bucket), f"{output}/{landing_dir}")

    files = with_bodies(
        walk_folder(spark, f"{output}/{LANDING_PREFIX}"), f"{output}/{LANDING_PREFIX}"
    )
    size = length("body").cast("bigint").alias("size_bytes")
    digest = checksum(col("body")).alias("sha256")
    return files.select(concat(lit(LANDING_PREFIX), key).alias("path"), size, digest)


def bucket_ingest_copy(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "docs",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Copy a bucket's files into a single dated landing folder and count those overwritten by name collisions.

    The new objects and their bodies are written to ``landed``. The returned checksums are computed from those bodies.
    """
    output = resolve_output_folder(spark, output, "bucket_ingest_copy")
    source_objects = filter_by_bucket(
        read_table(spark, tables, "stored_objects"), bucket
    )
    files = source_objects.select("object_key", "size_bytes", "modified_at", "body")
    copies = flatten_listing(
        files, f"{LANDING_PREFIX}{bucket}/{format_run_folder(as_of)}/"
    )
    landed = store(
        copies.withColumnRenamed("object_key", "source_key"), f"{output}/landed"
    )
    digest = checksum(col("body")).alias("sha256")
    return landed.select(
        "target_key", "source_key", "size_bytes", digest, "overwritten"
    )
