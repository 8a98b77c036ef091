"""List, read, write, copy and move files using listing DataFrames.

A listing has one row per file: ``object_key``, ``size_bytes``, ``modified_at`` and, if it was fetched, ``body``.
File operators work on listings, whether they come from a folder or from an object store inventory.

Spark's writers cannot control file names, so tasks write and copy files through Arrow file systems, which read
credentials from the executors' environment. Writes overwrite any file with the same name, which makes task
retries and reruns idempotent.
"""

import posixpath
import shutil
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, lit, struct, substr
from pyspark.sql.types import StructType

from loadwright.errors import DeliveryError, require_choice
from loadwright.operators.callbacks import process_each
from loadwright.operators.frames import create_local_df, union_all
from loadwright.sources import filesystem
from loadwright.workspace import checkpoint

COMPRESSION_SUFFIXES = {"gzip": ".gz", "bz2": ".bz2"}

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_ENTRY_SCHEMA = (
    "object_key string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
)
_COPY_BUFFER_BYTES = 8 * 2**20


def list_folder(spark: SparkSession, folder: str, glob_pattern: str = "*") -> DataFrame:
    """Return a listing of the files under ``folder``, with keys relative to it.

    File contents are read only if the query uses ``body``. Spark skips empty files and names that start with
    ``.`` or ``_``; ``walk_folder`` includes them.
    """
    root = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return files_df.select(
        substr("path", lit(len(root) + 1)).alias("object_key"),
        col("length").alias("size_bytes"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        col("content").alias("body"),
    )


def walk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list every file under ``folder``, without ``body``. The result is empty if the folder is missing.

    Executors traverse the tree breadth-first, so no single machine has to hold all the file names.
    """
    root = filesystem.qualify_path(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_folder = _Folder(root)
        for batch in batches:
            yield from map(root_folder.children, batch["object_key"].to_pylist())

    level_dfs = []
    folders_df = create_local_df(spark, [("",)], "object_key string")
    while not folders_df.isEmpty():
        level_dfs.append(
            checkpoint(
                _repartition_listing(folders_df).mapInArrow(
                    list_children, _ENTRY_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("object_key")
    return union_all(level_dfs).where(~col("is_folder")).drop("is_folder")


def with_bodies(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with the contents of each listed file under ``folder``."""
    root = filesystem.qualify_path(listing_df.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_folder = _Folder(root)
        for batch in batches:
            for index, key in enumerate(batch["object_key"].to_pylist()):
                with root_folder.open(key) as stream:
                    yield batch.slice(index, 1).append_column(
                        "body", pa.array([stream.read()], pa.binary())
                    )

    return _repartition_listing(listing_df).mapInArrow(
        read_files, listing_df.schema.toNullable().add("body", "binary")
    )


def write_objects(objects_df: DataFrame, folder: str) -> int:
    """Write each non-null ``body`` to ``folder/object_key`` and return the number of files written.

    Keys that would escape the folder are rejected to prevent path traversal.
    """
    root = filesystem.qualify_path(objects_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_folder = _Folder(root)
        for batch in batches:
            for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
                with root_folder.create(key) as stream:
                    stream.write(body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    contents_df = objects_df.where(col("body").isNotNull()).select(
        "object_key", col("body").cast("binary")
    )
    return (
        contents_df.mapInArrow(write_files, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def copy_files(
    listing_df: DataFrame, source: str, target: str, compression: str | None = None
) -> DataFrame:
    """Eagerly copy the listed files and return ``bytes_transferred``, ``duration_seconds`` and ``error`` for each.

    Files are streamed, so they can be any size, and are compressed on the fly if ``compression`` is set. A file
    that cannot be copied, or does not match its listed size, fails without affecting the others.
    """
    if compression:
        require_choice("compression", compression, COMPRESSION_SUFFIXES)
    spark = listing_df.sparkSession
    suffix = COMPRESSION_SUFFIXES.get(compression, "")
    source_folder, target_folder = (
        _Folder(filesystem.qualify_path(spark, folder)) for folder in (source, target)
    )

    def copy_file(file: dict[str, Any]) -> dict[str, Any]:
        key = file["object_key"]
        start_time = time.monotonic()
        with source_folder.open(key) as reader, target_folder.create(
            key + suffix, compression
        ) as writer:
            shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
            if reader.tell() != file["size_bytes"]:
                raise OSError(
                    f"{key} has {reader.tell()} bytes, not {file['size_bytes']} as listed"
                )
        return {
            "bytes_transferred": file["size_bytes"],
            "duration_seconds": time.monotonic() - start_time,
        }

    files_df = _repartition_listing(listing_df).select(
        struct("object_key", "size_bytes").alias("file")
    )
    results_df = process_each(
        files_df, "file", copy_file, "bytes_transferred bigint, duration_seconds double"
    )
    return checkpoint(
        results_df.select(
            "file.object_key", "bytes_transferred", "duration_seconds", "error"
        )
    )


def move_files(
    moves_df: DataFrame, source: str, target: str, supersede: bool = False
) -> DataFrame:
    """Eagerly move each ``source/object_key`` to ``target/new_key`` and return the ``error``, if any, for each.

    Both folders must be on the same file system. Repeating a completed move is a no-op. If the target file exists,
    the move fails unless ``supersede`` is set, which first moves that file to a new folder under ``target/_replaced``.
    """
    spark = moves_df.sparkSession
    backup = (
        f"{filesystem.REPLACED_FOLDER}/{uuid.uuid4().hex[:12]}" if supersede else None
    )
    source_folder, target_folder = (
        _Folder(filesystem.qualify_path(spark, folder)) for folder in (source, target)
    )

    def move_file(file: dict[str, Any]) -> dict[str, Any]:
        source_folder.move(file["object_key"], target_folder, file["new_key"], backup)
        return {}

    files_df = _repartition_listing(moves_df).select(
        struct("object_key", "new_key").alias("file")
    )
    return checkpoint(
        process_each(files_df, "file", move_file, StructType()).select(
            "file.*", "error"
        )
    )


def raise_on_transfer_errors(transfers_df: DataFrame) -> DataFrame:
    """Raise if any file in a ``copy_files`` or ``move_files`` result failed; otherwise drop the ``error`` column."""
    if failure := transfers_df.where(col("error").isNotNull()).first():
        raise DeliveryError(
            f"not every file arrived, such as {failure.object_key}: {failure.error}"
        )
    return transfers_df.drop("error")


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition by key. Listing rows are small but costly to process, so Spark would otherwise use too few tasks."""
    return listing_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism, "object_key"
    )


class _Folder:
    """Arrow file system wrapper rooted at one folder, for use inside a task."""

    def __init__(self, root: str):
        scheme, _, path = root.partition(":")
        if scheme == "file":
            self.system = arrow_fs.LocalFileSystem()
            self.root = posixpath.normpath(path)
        else:
            self.system, self.root = arrow_fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{path}"
            )
        # Object store uploads become visible only on close; local and HDFS writes need a rename to be atomic.
        self.has_folders = self.system.type_name in ("local", "hdfs")
        self.known_folders: set[str] = set()

    def children(self, key: str) -> pa.RecordBatch:
        infos = self.system.get_file_info(
            arrow_fs.FileSelector(posixpath.join(self.root, key), allow_not_found=True)
        )
        entries = [
            entry
            for entry in infos
            if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
        ]
        return pa.record_batch(
            {
                "object_key": pa.array(
                    [posixpath.join(key, entry.base_name) for entry in entries],
                    pa.string(),
                ),
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us")
                ),
                "is_folder": pa.array(
                    [not entry.is_file for entry in entries], pa.bool_()
                ),
            }
        )

    def open(self, key: str) -> pa.NativeFile:
        return self.system.open_input_file(self._path(key))

    @contextmanager
    def create(
        self, key: str, compression: str | None = None
    ) -> Iterator[pa.NativeFile]:
        path = staging_path = self._path(key)
        if self.has_folders:
            staging_path = f"{self._parent_made_for(path)}/.{uuid.uuid4().hex}.part"
        stream = self.system.open_output_stream(staging_path, compression=compression)
        try:
            with stream:
                yield stream
        except Exception:
            if staging_path != path:
                self.system.delete_file(staging_path)
            raise
        if staging_path != path:
            self.system.move(staging_path, path)

    def move(
        self,
        key: str,
        target_folder: "_Folder",
        new_key: str,
        backup_prefix: str | None = None,
    ) -> None:
        paths = [self._path(key), target_folder._path(new_key)]
        src_exists, dst_exists = (
            info.type != arrow_fs.FileType.NotFound
            for info in self.system.get_file_info(paths)
        )
        if src_exists and dst_exists:
            if backup_prefix is None:
                raise FileExistsError(paths[1])
            target_folder.move(new_key, target_folder, f"{backup_prefix}/{new_key}")
        if src_exists or not dst_exists:
            self._parent_made_for(paths[1])
            self.system.move(*paths)

    def _parent_made_for(self, path: str) -> str:
        parent = posixpath.dirname(path)
        if self.has_folders and parent not in self.known_folders:
            self.system.create_dir(parent)
            self.known_folders.add(parent)
        return parent

    def _path(self, key: str) -> str:
        if any(part in ("", ".", "..") for part in key.split("/")):
            raise ValueError(f"{key!r} is no relative file name")
        return posixpath.join(self.root, key)
