"""File watch, sync, verification and retention operators for object listings (see ``sources.objects``).

These operators return plans and updated listings. They never modify files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from loadwright.functions.binary import base64_md5, checksum
from loadwright.functions.columns import all_of, any_of, is_true, sum_or_zero
from loadwright.functions.paths import matches_glob, matches_template, parent_folder
from loadwright.functions.text import utf8_text
from loadwright.functions.times import timestamp_literal
from loadwright.operators.frames import create_local_df, union_all


def filter_by_bucket(listing: DataFrame, bucket: str) -> DataFrame:
    """Filter a listing to the objects in ``bucket``."""
    return listing.where(col("bucket_name") == bucket)


@dataclass(frozen=True)
class FileWatch:
    """Files that a load waits for, defined by a ``template`` and optional size, age and content requirements.

    The watch is ready with exactly ``expected_count`` valid files, or with at least one if that is not set.
    """

    name: str
    bucket: str
    template: str
    min_bytes: int | None = None
    max_age_hours: float | None = None
    content_pattern: str | None = None
    expected_count: int | None = None

    def is_valid(self, as_of: datetime) -> Column:
        """Return whether a file meets all configured requirements."""
        conditions = []
        if self.min_bytes is not None:
            conditions.append(col("size_bytes") >= self.min_bytes)
        if self.max_age_hours is not None:
            conditions.append(
                col("modified_at")
                >= timestamp_literal(as_of - timedelta(hours=self.max_age_hours))
            )
        if self.content_pattern is not None:
            conditions.append(utf8_text(col("body")).rlike(self.content_pattern))
        return is_true(all_of(conditions))


def match_watched_files(
    listing: DataFrame, watches: Sequence[FileWatch], as_of: datetime
) -> DataFrame:
    """Return the files that match each watch, with a ``valid`` flag.

    File contents are read only for watches with a ``content_pattern``.
    """
    return union_all(
        filter_by_bucket(listing, watch.bucket)
        .where(matches_template(col("object_key"), watch.template))
        .select(
            lit(watch.name).alias("watch_name"),
            "object_key",
            "size_bytes",
            "modified_at",
            watch.is_valid(as_of).alias("valid"),
        )
        for watch in watches
    )


def summarize_watches(files: DataFrame, watches: Sequence[FileWatch]) -> DataFrame:
    """Count each watch's matched and valid files from ``match_watched_files``, and report if it is ``ready``."""
    expected_counts = [(watch.name, watch.expected_count) for watch in watches]
    expected_df = create_local_df(
        files.sparkSession, expected_counts, "watch_name string, expected bigint"
    )
    valid_count = count_if("valid")
    return (
        union_all([files, expected_df])
        .groupBy("watch_name")
        .agg(
            count("object_key").alias("matched"),
            valid_count.alias("valid_files"),
            sum_or_zero(when(col("valid"), col("size_bytes"))).alias("valid_bytes"),
            coalesce(valid_count == F.max("expected"), valid_count > 0).alias("ready"),
        )
    )


def plan_sync(
    source: DataFrame,
    target: DataFrame,
    include: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
    delete_extra: bool = False,
) -> DataFrame:
    """Plan a one-way sync from ``source`` to ``target``, comparing file size and modification time.

    The ``action`` for a key is ``copy_new``, ``copy_changed`` or ``skip``. Keys found only in the target get
    ``delete`` if ``delete_extra`` is set, and ``keep`` otherwise. Keys filtered out by the glob patterns are ignored.
    """
    key = col("object_key")
    in_scope = any_of(matches_glob(key, glob) for glob in include) & ~any_of(
        matches_glob(key, glob) for glob in exclude
    )
    pairs = _full_join_listings(
        source.where(in_scope),
        target.where(in_scope),
        col("size_bytes"),
        col("modified_at"),
    )
    src, dst = col("source"), col("target")
    is_up_to_date = (src["size_bytes"] == dst["size_bytes"]) & (
        src["modified_at"] <= dst["modified_at"]
    )
    action = (
        when(dst.isNull(), "copy_new")
        .when(src.isNull(), "delete" if delete_extra else "keep")
        .when(is_up_to_date, "skip")
        .otherwise("copy_changed")
    )
    bytes_to_copy = when(is_copy(col("action")), src["size_bytes"]).otherwise(0)
    return pairs.withColumn("action", action).select(
        "object_key", "action", bytes_to_copy.alias("bytes_to_copy")
    )


def is_copy(action: Column) -> Column:
    """Return whether a sync plan action copies the file."""
    return action.isin("copy_new", "copy_changed")


def apply_sync_to_listing(
    source: DataFrame, target: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the target listing after applying ``plan``. Copied files keep their source modification time."""
    copies = plan.where(is_copy(col("action")))
    replaced = plan.where(~col("action").isin("skip", "keep"))
    return target.join(replaced, "object_key", "left_anti").unionByName(
        source.join(copies, "object_key", "left_semi")
    )


def verify_copy(
    source: DataFrame, target: DataFrame, algorithm: str = "sha256"
) -> DataFrame:
    """Compare two listings file by file. Contents are hashed before the join to avoid shuffling them.

    The ``verdict`` is ``missing``, ``extra``, ``size_differs``, ``unverified`` (contents are unavailable),
    ``checksum_differs`` or ``ok``. ``store_md5_ok`` indicates whether the MD5 reported by the target store is correct.
    """
    body = col("body")
    md5_ok = (
        col("content_md5") == base64_md5(body)
        if "content_md5" in target.columns
        else lit(None)
    )
    compare_columns = col("size_bytes"), checksum(body, algorithm).alias("digest")
    pairs = _pack_join_side(source, "source", *compare_columns).join(
        _pack_join_side(
            target, "copy", *compare_columns, md5_ok.cast("boolean").alias("md5_ok")
        ),
        "object_key",
        "full",
    )
    src, dst = col("source"), col("copy")
    verdict = (
        when(dst.isNull(), "missing")
        .when(src.isNull(), "extra")
        .when(src["size_bytes"] != dst["size_bytes"], "size_differs")
        .when(src["digest"].isNull() | dst["digest"].isNull(), "unverified")
        .when(src["digest"] != dst["digest"], "checksum_differs")
        .otherwise("ok")
    )
    return pairs.select(
        "object_key",
        src["digest"].alias(f"source_{algorithm}"),
        dst["digest"].alias(f"copy_{algorithm}"),
        verdict.alias("verdict"),
        dst["md5_ok"].alias("store_md5_ok"),
        src["size_bytes"].alias("source_bytes"),
        dst["size_bytes"].alias("copy_bytes"),
    )


def is_expired(as_of: datetime, retention_days: int) -> Column:
    """Return whether a file is older than the retention period."""
    return col("modified_at") < timestamp_literal(
        as_of - timedelta(days=retention_days)
    )


def summarize_expiry_by_folder(
    listing: DataFrame, as_of: datetime, retention_days: int
) -> DataFrame:
    """Summarize expired and retained files for each folder that directly contains an expired file.

    ``drop_folder`` is true if every file directly in the folder has expired.
    """
    expired = is_expired(as_of, retention_days)
    folders = listing.groupBy(
        "bucket_name", parent_folder(col("object_key")).alias("folder")
    ).agg(
        count_if(expired).alias("expired_files"),
        F.sum(when(expired, col("size_bytes"))).alias("expired_bytes"),
        count_if(~expired).alias("kept_files"),
        F.min("modified_at").alias("oldest"),
        bool_and(expired).alias("drop_folder"),
    )
    return folders.where(col("expired_files") > 0)


def _pack_join_side(listing: DataFrame, alias: str, *columns: Column) -> DataFrame:
    return listing.select("object_key", struct(*columns).alias(alias))


def _full_join_listings(
    source: DataFrame, target: DataFrame, *columns: Column
) -> DataFrame:
    return _pack_join_side(source, "source", *columns).join(
        _pack_join_side(target, "target", *columns), "object_key", "full"
    )
