"""Pack file listings into standard archive formats and unpack them.

A zip or tar file can only be written by one task, so a listing is split by size into multiple bundles. Each bundle
is a self-contained archive that standard tools can open.
"""

import bz2
import gzip
import io
import posixpath
import tarfile
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.errors import describe_error, require_choice
from loadwright.functions.paths import has_suffix
from loadwright.operators.frames import to_struct_type
from loadwright.operators.ordering import with_exclusive_running_total
from loadwright.workspace import checkpoint

BUNDLE_FORMATS = ("zip", "tar", "tar.gz", "tar.bz2")
ARCHIVE_SUFFIXES = (".zip", ".tar", ".tgz", ".tbz2", ".gz", ".bz2")
DEFAULT_BUNDLE_BYTES = 64 * 2**20

# Upper bounds on per-entry overhead (excluding content and name) and on the trailer of an uncompressed tar file.
_ENTRY_OVERHEAD_BYTES = 2560
_TAR_END_BYTES = tarfile.RECORDSIZE + 2 * tarfile.BLOCKSIZE

# Incompressible content grows by at most this factor.
_MAX_EXPANSION_RATIO = 1.01

# The range of timestamps supported by the zip format.
_ZIP_TIMESTAMP_RANGE = datetime(1980, 1, 1), datetime(2107, 12, 31)
_MEMBER_SCHEMA = "archive_key string, object_key string, body binary, error string"


def with_bundle_numbers(
    listing: DataFrame,
    bundle_bytes: int = DEFAULT_BUNDLE_BYTES,
    bundle_format: str = "zip",
) -> DataFrame:
    """Assign a ``bundle`` to each file in a metadata-only listing, capping multi-file bundles at ``bundle_bytes``.

    Files are bucketed by cumulative byte offset, so those that start within the same stride share a bundle. The
    stride leaves headroom for the largest of them to extend past the boundary. A file larger than half a bundle
    counts as exactly one stride and therefore gets its own bundle.
    """
    capacity = bundle_bytes - (_TAR_END_BYTES if bundle_format == "tar" else 0)
    body_bytes = ceil(greatest("size_bytes", lit(0)) * _MAX_EXPANSION_RATIO)
    sized_files = checkpoint(
        listing.withColumn(
            "_cost", body_bytes + 2 * octet_length("object_key") + _ENTRY_OVERHEAD_BYTES
        )
    )
    is_small_file = col("_cost") <= capacity // 2
    stride = max(
        1,
        capacity
        - (sized_files.where(is_small_file).agg(F.max("_cost")).first()[0] or 0),
    )
    with_lengths = sized_files.withColumn(
        "_length", when(is_small_file, col("_cost")).otherwise(stride)
    )
    with_offsets = with_exclusive_running_total(
        with_lengths, [is_small_file, "object_key"], "_length", "_offset"
    )
    return with_offsets.select(
        *listing.columns, expr(f"_offset div {stride}").alias("bundle")
    )


def pack(listing: DataFrame, bundle_format: str = "zip", level: int = 6) -> DataFrame:
    """Build one archive per ``bundle`` in the listing and return its ``object_key`` and ``body``."""
    require_choice("bundle_format", bundle_format, BUNDLE_FORMATS)

    def pack_bundle(files: pa.Table) -> pa.Table:
        name = f"bundle-{files['bundle'][0].as_py():05d}.{bundle_format}"
        members = files.sort_by("object_key").to_pylist()
        body = (
            _build_zip(members, level)
            if bundle_format == "zip"
            else _build_tar(members, bundle_format, level)
        )
        return pa.table({"object_key": [name], "body": [body]})

    files = listing.select(
        "bundle", "object_key", col("modified_at").cast("timestamp_ntz"), "body"
    )
    return files.groupBy("bundle").applyInArrow(
        pack_bundle, "object_key string, body binary"
    )


def unpack(listing: DataFrame) -> DataFrame:
    """Extract the listed archives to one row per file: ``archive_key``, ``object_key``, ``size_bytes`` and ``body``.

    The format is inferred from the suffix. A gzip or bzip2 file yields one file, named after the archive without its
    suffix. A corrupt archive yields the files extracted before the failure, followed by a row with the ``error``.
    """
    schema = to_arrow_schema(to_struct_type(_MEMBER_SCHEMA))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
                for row in _try_extract_members(key, body.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row.get("body", b"")) + _ENTRY_OVERHEAD_BYTES
                    if buffered_bytes >= DEFAULT_BUNDLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    archives = listing.where(
        has_suffix(col("object_key"), ARCHIVE_SUFFIXES, ignore_case=True)
    )
    members = archives.select("object_key", "body").mapInArrow(
        unpack_batches, _MEMBER_SCHEMA
    )
    size = length("body").cast("bigint").alias("size_bytes")
    return members.select("archive_key", "object_key", size, "body", "error")


def _build_zip(files: list[dict[str, Any]], level: int) -> bytes:
    buffer, (earliest, latest) = io.BytesIO(), _ZIP_TIMESTAMP_RANGE
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in files:
            entry = zipfile.ZipInfo(
                file["object_key"],
                min(max(file["modified_at"], earliest), latest).timetuple()[:6],
            )
            archive.writestr(entry, file["body"], zipfile.ZIP_DEFLATED, level)
    return buffer.getvalue()


def _build_tar(files: list[dict[str, Any]], bundle_format: str, level: int) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for file in files:
            entry = tarfile.TarInfo(file["object_key"])
            entry.size = len(file["body"])
            entry.mtime = int(
                file["modified_at"].replace(tzinfo=timezone.utc).timestamp()
            )
            archive.addfile(entry, io.BytesIO(file["body"]))
    if bundle_format == "tar.gz":
        return gzip.compress(buffer.getvalue(), level, mtime=0)
    return (
        bz2.compress(buffer.getvalue(), level)
        if bundle_format == "tar.bz2"
        else buffer.getvalue()
    )


def _try_extract_members(key: str, content: bytes | None) -> Iterator[dict[str, Any]]:
    try:
        for name, body in _members(posixpath.basename(key), content):
            yield {
                "archive_key": key,
                "object_key": name.encode(errors="replace").decode(),
                "body": body,
            }
    except Exception as error:
        yield {"archive_key": key, "error": describe_error(error)}


def _members(name: str, content: bytes | None) -> Iterator[tuple[str, bytes]]:
    if not content:
        raise ValueError("the archive is empty or was not fetched")
    stem, _, suffix = name.rpartition(".")
    if suffix.lower() == "zip":
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield from (
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            )
    elif suffix.lower() in ("tar", "tgz", "tbz2") or stem.lower().endswith(".tar"):
        with tarfile.open(fileobj=io.BytesIO(content)) as archive:
            files = (entry for entry in archive if entry.isfile())
            yield from (
                (entry.name.removeprefix("./"), archive.extractfile(entry).read())
                for entry in files
            )
    else:
        yield stem, (
            gzip.decompress(content)
            if suffix.lower() == "gz"
            else bz2.decompress(content)
        )
