"""Folder operations and small-file I/O for any file system that Spark can write to.

These helpers handle marker files, reports and folder names, never dataset contents. None of them deletes files.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Spark's readers ignore names that start with an underscore.
REPLACED_FOLDER = "_replaced"

# Object stores implement rename as a copy, which is slow but uses almost no client resources.
_CONCURRENT_RENAMES = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_files(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether any file under ``folder`` ends in ``suffix``, ignoring ``_replaced`` backups.

    The listing stops at the first match.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        path = files.next().getPath().toString()
        if path.endswith(suffix) and f"/{REPLACED_FOLDER}/" not in path:
            return True
    return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its file system's scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, target_by_source: Mapping[str, str]) -> None:
    """Rename each source path to its target, creating parent folders. Existing targets are never overwritten."""
    if not target_by_source:
        return
    fs, _ = _get_fs_and_path(spark, next(iter(target_by_source)))
    path_class = _hadoop_path_class(spark)

    def rename(source: str, target: str) -> None:
        target_path = path_class(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(path_class(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    for parent in {target.rpartition("/")[0] for target in target_by_source.values()}:
        fs.mkdirs(path_class(parent))
    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, target_by_source, target_by_source.values()))


def set_aside(spark: SparkSession, path: str) -> None:
    """Move any existing file or folder at ``path`` into a sibling ``_replaced`` backup folder.

    Spark's overwrite mode would delete it before the new data is written, regardless of who created it.
    """
    if exists(spark, path):
        parent, _, name = qualify_path(spark, path).rpartition("/")
        move(
            spark, {path: f"{parent}/{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex[:12]}"}
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single-line JSON document, serializing dates as ISO 8601 strings and decimals as exact strings."""
    write_text(spark, path, json.dumps(document, default=_json_default) + "\n")


def write_report(spark: SparkSession, folder: str, **measures: Any) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output folder."""
    logger.info("%s: %s", folder, measures)
    write_json(spark, f"{folder}/report.json", measures)


def _json_default(value: Any) -> str:
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value)
    raise TypeError(f"cannot write a {type(value).__name__} as JSON")


def _hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
