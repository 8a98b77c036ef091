"""Plan file moves into an object store's landing zone and from there to its archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    overlay,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from loadwright.errors import require_choice
from loadwright.functions.paths import file_name
from loadwright.functions.times import seconds_between, timestamp_literal
from loadwright.operators.frames import evaluate_once
from loadwright.operators.joins import lookup_side

LANDING_PREFIX = "landing/"
ARCHIVE_PREFIX = "landing/archive/"
TIMESTAMP_PARTITION_MARKER = "/op_date_ts="


def plan_archive_moves(listing: DataFrame) -> DataFrame:
    """Return each landed file's ``new_key`` in the archive, and whether it ``replaces`` an existing file."""
    key = col("object_key")
    landed = listing.where(
        key.startswith(LANDING_PREFIX) & ~key.startswith(ARCHIVE_PREFIX)
    )
    moves = landed.withColumn(
        "new_key", overlay(key, lit(ARCHIVE_PREFIX), 1, len(LANDING_PREFIX))
    )
    archived = listing.where(key.startswith(ARCHIVE_PREFIX)).select(
        key.alias("new_key"), lit(True).alias("taken")
    )
    replaces = col("taken").isNotNull().alias("replaces")
    return moves.join(archived, "new_key", "left").select(
        "object_key", "new_key", "size_bytes", replaces
    )


def plan_landing(
    incoming_files: DataFrame, landing_files: DataFrame, pick: str = "oldest"
) -> DataFrame:
    """Choose an action for each feed's oldest (or newest) pending file, named ``FEED#TIMESTAMP_...``.

    The ``action`` is ``busy`` while an earlier file of the feed is still in the landing zone, ``already_archived``
    if this timestamp has been processed, ``archive_empty`` for an empty file, and otherwise ``land``.
    """
    require_choice("pick", pick, ("oldest", "newest"))
    key = col("object_key")
    epoch_seconds = seconds_between(timestamp_literal("1970-01-01"), col("modified_at"))
    sort_key = epoch_seconds if pick == "oldest" else -epoch_seconds
    feeds = (
        incoming_files.where(key.contains("#"))
        .groupBy(substring_index(key, "#", 1).alias("feed"))
        .agg(
            F.min(struct(sort_key, key, "size_bytes")).alias("file"),
            count("*").alias("waiting"),
        )
    )
    timestamp = substring_index(substring_index("file.object_key", "#", -1), "_", 1)
    next_files = feeds.select(
        "feed",
        "file.object_key",
        "file.size_bytes",
        timestamp.alias("op_date_ts"),
        "waiting",
    )

    feed_prefix = concat(lit(LANDING_PREFIX), "feed", lit(TIMESTAMP_PARTITION_MARKER))
    landing_path = concat(feed_prefix, "op_date_ts", lit("/"))
    archive_path = concat(
        lit(ARCHIVE_PREFIX),
        "feed",
        lit(TIMESTAMP_PARTITION_MARKER),
        "op_date_ts",
        lit("/"),
    )
    existing_prefixes = _timestamp_partition_prefixes(landing_files)
    joined_df = next_files.join(
        existing_prefixes.toDF("busy"), feed_prefix == col("busy"), "left"
    )
    joined_df = joined_df.join(
        existing_prefixes.toDF("done"), archive_path == col("done"), "left"
    )
    action = (
        when(col("busy").isNotNull(), "busy")
        .when(col("done").isNotNull(), "already_archived")
        .when(col("size_bytes") == 0, "archive_empty")
        .otherwise("land")
    )
    folder = when(action == "land", landing_path).when(
        action == "archive_empty", archive_path
    )
    return joined_df.select(
        "feed",
        "object_key",
        "op_date_ts",
        "waiting",
        action.alias("action"),
        concat(folder, key).alias("target_key"),
    )


def flatten_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Add a ``target_key`` that places each file directly in ``folder`` under its file name.

    When names collide, the file with the greatest source key is kept and ``overwritten`` counts the others.
    Collisions are resolved using only the names, to avoid shuffling file contents.
    """
    files = listing.where(~col("object_key").endswith("/"))
    files = files.withColumn(
        "target_key", concat(lit(folder), file_name(col("object_key")))
    )
    overwritten_count = (count("*") - 1).alias("overwritten")
    target_keys = files.groupBy("target_key").agg(
        F.max("object_key").alias("_winner"), overwritten_count
    )
    joined_df = files.join(
        lookup_side(target_keys.where(col("overwritten") > 0)), "target_key", "left"
    )
    deduplicated_df = joined_df.where(
        col("object_key") == coalesce("_winner", "object_key")
    )
    return deduplicated_df.select(
        *files.columns, coalesce("overwritten", lit(0)).alias("overwritten")
    )


def apply_moves_to_listing(
    listing: DataFrame, moves: DataFrame, from_bucket: str, to_bucket: str
) -> DataFrame:
    """Return the listing after moving each ``object_key`` in ``moves`` to its ``new_key``.

    Existing objects at the destination are overwritten.
    """
    join_keys = ["bucket_name", "object_key"]
    moves = lookup_side(moves.select("object_key", "new_key"))
    destinations = moves.select(
        lit(to_bucket).alias("bucket_name"), col("new_key").alias("object_key")
    )
    sources = moves.withColumn("bucket_name", lit(from_bucket))
    remaining = listing.join(destinations, join_keys, "left_anti").join(
        sources, join_keys, "left"
    )
    new_location = {
        "bucket_name": when(col("new_key").isNull(), col("bucket_name")).otherwise(
            to_bucket
        ),
        "object_key": coalesce("new_key", "object_key"),
    }
    return remaining.withColumns(new_location).select(*listing.columns)


def _timestamp_partition_prefixes(listing: DataFrame) -> DataFrame:
    """Return the distinct landing zone key prefixes that contain the timestamp partition marker.

    These allow a prefix match to run as an equi-join.
    """
    keys = listing.where(
        col("object_key").startswith(LANDING_PREFIX)
        & col("object_key").contains(TIMESTAMP_PARTITION_MARKER)
    )
    parts = evaluate_once(keys, parts=split("object_key", "(?<=[/=])"))
    prefixes = transform(
        "parts", lambda _, index: array_join(F.slice("parts", 1, index + 1), "")
    )
    prefix = col("prefix")
    ends_with_delimiter = prefix.endswith("/") | prefix.endswith("=")
    prefixes_df = parts.select(explode(prefixes).alias("prefix"))
    return prefixes_df.where(
        prefix.contains(TIMESTAMP_PARTITION_MARKER) & ends_with_delimiter
    ).distinct()
