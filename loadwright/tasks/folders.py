"""Tasks that copy, move, archive and ingest the files in a folder. None of them deletes files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from loadwright.errors import ConfigurationError, DeliveryError
from loadwright.functions.paths import (
    file_name,
    has_suffix,
    matches_glob,
    parent_folder,
)
from loadwright.operators.bundles import (
    ARCHIVE_SUFFIXES,
    DEFAULT_BUNDLE_BYTES,
    pack,
    unpack,
    with_bundle_numbers,
)
from loadwright.operators.frames import create_counts_df
from loadwright.operators.landing_zone import plan_landing, plan_archive_moves
from loadwright.operators.listings import is_copy, plan_sync
from loadwright.sources import filesystem
from loadwright.sources.objects import (
    raise_on_transfer_errors,
    copy_files,
    move_files,
    walk_folder,
    with_bodies,
    write_objects,
)
from loadwright.streaming.files import load_new_files
from loadwright.workspace import checkpoint


def sync_folder(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    include: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Copy files that are missing, outdated or a different size in the target, and return the outcome for each.

    Files that exist only in the target are retained and reported with the action ``keep``.
    """
    plan = plan_sync(
        _files(spark, source), walk_folder(spark, target), include, exclude
    )
    if dry_run:
        return plan
    files_to_copy = plan.where(is_copy(col("action"))).withColumnRenamed(
        "bytes_to_copy", "size_bytes"
    )
    return plan.join(
        raise_on_transfer_errors(copy_files(files_to_copy, source, target)),
        "object_key",
        "left",
    )


def compress_files(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    compression: str = "gzip",
    name_pattern: str = "*",
) -> DataFrame:
    """Write a ``gzip`` or ``bz2`` compressed copy of each file."""
    return raise_on_transfer_errors(
        copy_files(_files(spark, source, name_pattern), source, target, compression)
    )


def pack_folder(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    bundle_format: str = "zip",
    name_pattern: str = "*",
    subfolders: bool = True,
    bundle_bytes: int = DEFAULT_BUNDLE_BYTES,
    level: int = 6,
) -> DataFrame:
    """Pack a folder's files into size-limited zip or tar archives. ``target`` must not already exist."""
    if filesystem.exists(spark, target):
        raise ConfigurationError(f"{target} exists already")
    files = _files(spark, source, name_pattern)
    files = files if subfolders else files.where(~col("object_key").contains("/"))
    bundles = pack(
        with_bodies(with_bundle_numbers(files, bundle_bytes, bundle_format), source),
        bundle_format,
        level,
    )
    count = write_objects(bundles, target)
    return create_counts_df(
        spark,
        bundles=count,
        compressed_bytes=filesystem.total_bytes(spark, target) if count else 0,
    )


def unpack_folder(
    spark: SparkSession, *, source: str, target: str, name_pattern: str = "*"
) -> DataFrame:
    """Extract each archive into the matching subfolder of ``target``, then raise an error if any was corrupt."""
    error_observation = Observation()
    target_key = concat(parent_folder(col("archive_key")), "object_key")
    is_archive = has_suffix(col("object_key"), ARCHIVE_SUFFIXES, ignore_case=True)
    members = unpack(
        with_bodies(_files(spark, source, name_pattern).where(is_archive), source)
    )
    members = members.observe(
        error_observation,
        F.min(concat("archive_key", lit(": "), "error")).alias("first"),
    )
    count = write_objects(members.withColumn("object_key", target_key), target)
    if error_observation.get["first"]:
        raise DeliveryError(
            f"not every archive could be unpacked, such as {error_observation.get['first']}"
        )
    return create_counts_df(spark, files=count)


def land_next_files(
    spark: SparkSession, *, drops: str, zone: str, pick: str = "oldest"
) -> DataFrame:
    """Move each feed's next ``FEED#STAMP_...`` file from ``drops`` to ``zone/landing``, skipping busy feeds."""
    plan = checkpoint(
        plan_landing(_files(spark, drops), walk_folder(spark, zone), pick)
    )
    files_to_move = plan.where(col("target_key").isNotNull()).withColumnRenamed(
        "target_key", "new_key"
    )
    raise_on_transfer_errors(move_files(files_to_move, drops, zone))
    return plan


def rotate_landing(spark: SparkSession, *, zone: str) -> DataFrame:
    """Move the files in ``zone/landing`` to its ``archive`` folder, backing up any existing file of the same name."""
    return raise_on_transfer_errors(
        move_files(plan_archive_moves(_files(spark, zone)), zone, zone, supersede=True)
    )


def ingest_new_files(
    spark: SparkSession,
    *,
    watched: str,
    schema: str,
    output: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append rows from new files to ``output/table``, skipping files already ingested with the same ``output``."""
    return load_new_files(
        spark,
        watched,
        schema,
        output,
        file_format=file_format,
        files_per_batch=files_per_batch,
    )


def _files(spark: SparkSession, folder: str, name_pattern: str = "*") -> DataFrame:
    if not filesystem.exists(spark, folder):
        raise ConfigurationError(f"there is no folder {folder}")
    return walk_folder(spark, folder).where(
        matches_glob(file_name(col("object_key")), name_pattern)
    )
