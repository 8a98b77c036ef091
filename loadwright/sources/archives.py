"""Write and verify compressed file archives in parallel.

An archive is a folder of compressed JSON Lines with one entry per file. Each entry holds an ``archive_key`` and
the file content, in ``text`` if it is valid UTF-8 and in ``base64`` otherwise. Unlike a single zip or tar file,
this layout can be read and written by many tasks at once.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    is_valid_utf8,
    length,
    lit,
    try_divide,
    unbase64,
    when,
)

from loadwright.errors import DeliveryError, describe_error, require_choice
from loadwright.functions.binary import encode_base64, checksum
from loadwright.functions.columns import sum_or_zero
from loadwright.operators.frames import create_local_df
from loadwright.session import run_concurrently
from loadwright.sources import filesystem
from loadwright.sources.datasets import read_dataset, write_dataset
from loadwright.sources.objects import copy_files, list_folder

CODECS = ("gzip", "bzip2")

_ENTRY_SCHEMA = "archive_key string, text string, base64 string"
_REPORT_SCHEMA = (
    "job_index int, name string, success boolean, files bigint, original_bytes bigint, compressed_bytes bigint,"
    " error string"
)


@dataclass(frozen=True)
class ArchiveSize:
    """An archive's file count and its size before and after compression."""

    files: int = 0
    original_bytes: int = 0
    compressed_bytes: int = 0


@dataclass(frozen=True)
class ArchiveJob:
    """An object listing to archive as part of a batch."""

    name: str
    objects: DataFrame
    path: str
    codec: str = "gzip"


def write_archive(
    objects_df: DataFrame, path: str, codec: str = "gzip", key_prefix: str = ""
) -> ArchiveSize:
    """Archive all objects with a non-null body, replacing any existing archive at ``path``."""
    require_choice("codec", codec, CODECS)
    body, observation = col("body"), Observation()
    is_text = is_valid_utf8(body.cast("string"))
    entries_df = (
        objects_df.where(body.isNotNull())
        .select("object_key", "body")
        .observe(observation, sum_or_zero(length(body)).alias("bytes"))
        .select(
            concat(lit(key_prefix), "object_key").alias("archive_key"),
            when(is_text, body.cast("string")).alias("text"),
            when(~is_text, encode_base64(body)).alias("base64"),
        )
    )
    file_count = write_dataset(
        entries_df, path, "json", mode="replace", compression=codec
    )
    return ArchiveSize(
        file_count,
        observation.get["bytes"],
        filesystem.total_bytes(objects_df.sparkSession, path),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as an object listing with decoded bodies."""
    entries_df = read_dataset(spark, path, "json", _ENTRY_SCHEMA)
    restored_df = entries_df.withColumn(
        "body", coalesce(col("text").cast("binary"), unbase64("base64"))
    )
    size_bytes = length("body").cast("bigint")
    return restored_df.select(
        col("archive_key").alias("object_key"), size_bytes.alias("size_bytes"), "body"
    )


def archive_with_index(
    objects_df: DataFrame, folder: str, key_prefix: str = "", algorithm: str = "sha256"
) -> DataFrame:
    """Archive an object listing, verify the archive against the source, and return its index.

    Writes ``entries``, a JSON ``index`` and ``verification.json`` to ``folder``. Sizes and checksums in the index
    are computed from the restored bytes; any mismatch with the source raises ``DeliveryError``. Objects with a
    null body are indexed as ``unreadable`` and mark the archive incomplete. Existing entries are not rewritten
    if they already match the source exactly.
    """
    spark = objects_df.sparkSession
    entries_path = f"{folder}/entries"

    def compare_with_archive() -> DataFrame:
        return _compare_checksums(
            objects_df, read_archive(spark, entries_path), key_prefix, algorithm
        )

    size = (
        _get_size_if_verified(compare_with_archive(), entries_path)
        if filesystem.exists(spark, f"{entries_path}/_SUCCESS")
        else None
    )
    size = size or write_archive(objects_df, entries_path, "gzip", key_prefix)
    return _write_verified_index(compare_with_archive(), size, folder, algorithm)


def archive_files(
    spark: SparkSession, source: str, folder: str, algorithm: str = "sha256"
) -> DataFrame:
    """Copy already compressed files to ``entries``, then verify and index them as ``archive_with_index`` does.

    The files are streamed unchanged, so Spark can read the archive the same way as the source.
    """
    files_df = list_folder(spark, source)
    entries_path = f"{folder}/entries"
    filesystem.set_aside(spark, entries_path)
    copies_df = copy_files(
        files_df.select("object_key", "size_bytes"), source, entries_path
    )
    file_count, total_bytes, error = copies_df.agg(
        count("*"), sum_or_zero("bytes_transferred"), F.min("error")
    ).first()
    if error:
        raise DeliveryError(f"not every file of {source} could be archived: {error}")
    comparison_df = _compare_checksums(
        files_df,
        list_folder(spark, entries_path) if file_count else files_df,
        "",
        algorithm,
    )
    return _write_verified_index(
        comparison_df,
        ArchiveSize(file_count, total_bytes, total_bytes),
        folder,
        algorithm,
    )


def archive_batch(spark: SparkSession, jobs: Sequence[ArchiveJob]) -> DataFrame:
    """Run archive jobs concurrently and return a report. A failed or empty job does not stop the others.

    The report has one row per job and a totals row with ``job_index`` -1. ``ratio`` is the fraction of bytes saved.
    """
    results = run_concurrently(spark, [partial(_try_archive_job, job) for job in jobs])
    rows = [
        (
            index,
            job.name,
            error is None,
            size.files,
            size.original_bytes,
            size.compressed_bytes,
            error,
        )
        for index, (job, (size, error)) in enumerate(zip(jobs, results))
    ]
    report_df = create_local_df(spark, rows, _REPORT_SCHEMA)
    totals_df = report_df.agg(
        lit(-1).alias("job_index"),
        (count("error") == 0).alias("success"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("files", "original_bytes", "compressed_bytes")
        ),
    )
    savings_ratio = try_divide(
        col("original_bytes") - col("compressed_bytes"), "original_bytes"
    )
    return report_df.unionByName(totals_df, allowMissingColumns=True).withColumn(
        "ratio", coalesce(savings_ratio, lit(0.0))
    )


def _write_verified_index(
    comparison_df: DataFrame, size: ArchiveSize, folder: str, algorithm: str
) -> DataFrame:
    spark = comparison_df.sparkSession
    is_readable = col("source_digest").isNotNull()
    observation = Observation()
    observed_df = comparison_df.observe(
        observation,
        count(algorithm).alias("restored_files"),
        sum_or_zero("original_bytes").alias("restored_bytes"),
        count_if("differs").alias("mismatches"),
        count_if(~is_readable).alias("unreadable"),
    )
    index_df = observed_df.select(
        "object_key",
        when(is_readable, "archived").otherwise("unreadable").alias("status"),
        when(is_readable, col("archive_key")).alias("archive_key"),
        "original_bytes",
        algorithm,
    )
    write_dataset(index_df, f"{folder}/index", "json", mode="replace")

    metrics = observation.get
    totals_match = (metrics["restored_files"], metrics["restored_bytes"]) == (
        size.files,
        size.original_bytes,
    )
    is_verified = totals_match and not metrics["mismatches"]
    report = {
        **asdict(size),
        **metrics,
        "verified": is_verified,
        "complete": is_verified and not metrics["unreadable"],
    }
    filesystem.write_json(spark, f"{folder}/verification.json", report)
    if not is_verified:
        raise DeliveryError(
            f"the archive in {folder} differs from its source: {report}"
        )
    return read_dataset(spark, f"{folder}/index", "json", index_df.schema)


def _compare_checksums(
    objects_df: DataFrame, archived_df: DataFrame, key_prefix: str, algorithm: str
) -> DataFrame:
    """Full outer join source and archive checksums on ``archive_key``, flagging mismatches in ``differs``."""
    key = col("object_key")
    digest = checksum(col("body"), algorithm)
    expected_df = objects_df.select(
        key,
        concat(lit(key_prefix), key).alias("archive_key"),
        digest.alias("source_digest"),
    )
    restored_df = archived_df.select(
        key.alias("archive_key"),
        col("size_bytes").alias("original_bytes"),
        digest.alias(algorithm),
    )
    joined_df = expected_df.join(restored_df, "archive_key", "full")
    return joined_df.withColumn(
        "differs", ~col("source_digest").eqNullSafe(col(algorithm))
    )


def _get_size_if_verified(
    comparison_df: DataFrame, entries_path: str
) -> ArchiveSize | None:
    totals_df = comparison_df.agg(
        count_if("differs"), count("original_bytes"), sum_or_zero("original_bytes")
    )
    mismatches, file_count, size = totals_df.first()
    return (
        None
        if mismatches
        else ArchiveSize(
            file_count,
            size,
            filesystem.total_bytes(comparison_df.sparkSession, entries_path),
        )
    )


def _try_archive_job(job: ArchiveJob) -> tuple[ArchiveSize, str | None]:
    try:
        if job.objects.where(col("body").isNotNull()).isEmpty():
            raise FileNotFoundError(f"{job.name} has no readable object")
        return write_archive(job.objects, job.path, job.codec), None
    except Exception as error:
        return ArchiveSize(), describe_error(error)
