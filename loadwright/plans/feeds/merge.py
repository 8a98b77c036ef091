"""Incrementally merge validated daily feed files into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.ordering import get_latest_per_key
from loadwright.operators.uploads import (
    get_csv_field,
    check_csv_field_patterns,
    parse_csv_records,
    filter_by_suffix,
)
from loadwright.plans.feeds.bulk_loads import list_uploaded_files
from loadwright.sources.versioned import VersionedTable
from loadwright.workspace import checkpoint, resolve_output_folder

FIELD_PATTERNS = {
    "id": r"[0-9]{1,18}",
    "name": r"(?s).+",
    "value": r"[0-9]+(?:\.[0-9]+)?",
}

# A file re-uploaded under the same name is treated as a new file.
_FILE_KEY_COLUMNS = ["object_key", "modified_at"]


def validated_feed_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate new CSV files, reject invalid files entirely, and upsert the rest into a table by ``id``.

    Each ID keeps the record from the most recently modified file, regardless of load order. The ``files`` manifest
    tracks every file seen, with a ``reason`` if rejected. Each load commits to the manifest first, then commits the
    same version of ``table``, so a restart resumes the interrupted load and no file is applied twice.
    """
    output = resolve_output_folder(spark, output, "validated_feed_merge")
    manifest = VersionedTable(spark, f"{output}/files")
    target = VersionedTable(spark, f"{output}/table")
    uploads = filter_by_suffix(list_uploaded_files(spark, tables), ".csv")
    if manifest.latest_version() > target.latest_version():
        _apply_latest_load(uploads, manifest, target)
    if _register_new_files(uploads, manifest):
        _apply_latest_load(uploads, manifest, target)
    return target.read().select("id", "name", "value", "object_key", "versions")


def _register_new_files(uploads: DataFrame, manifest: VersionedTable) -> bool:
    known_files = manifest.read()
    if known_files is not None:
        # Compare file keys first to avoid shuffling the contents of every previously seen file.
        new_keys = checkpoint(
            uploads.select(*_FILE_KEY_COLUMNS).join(
                known_files, _FILE_KEY_COLUMNS, "left_anti"
            )
        )
        if new_keys.isEmpty():
            return False
        uploads = uploads.join(
            broadcast_if_small(new_keys), _FILE_KEY_COLUMNS, "left_semi"
        )
    results = check_csv_field_patterns(uploads, FIELD_PATTERNS).withColumn(
        "load_no", lit(manifest.latest_version() + 1)
    )
    manifest.append(results)
    return True


def _apply_latest_load(
    uploads: DataFrame, manifest: VersionedTable, target: VersionedTable
) -> None:
    load_no = manifest.latest_version()
    accepted = (
        manifest.read()
        .where((col("load_no") == load_no) & col("reason").isNull())
        .select(*_FILE_KEY_COLUMNS)
    )
    records = parse_csv_records(
        uploads.join(broadcast_if_small(accepted), _FILE_KEY_COLUMNS, "left_semi")
    ).select(
        get_csv_field("id").cast("bigint").alias("id"),
        get_csv_field("name").alias("name"),
        get_csv_field("value").cast("double").alias("value"),
        *_FILE_KEY_COLUMNS,
        "record_no",
        lit(1).cast("bigint").alias("versions"),
    )
    latest = _get_latest_records(records)
    existing = target.read()
    if existing is not None:
        # Deduplicate only against existing rows with matching IDs to avoid shuffling or rewriting the rest.
        latest = checkpoint(latest)
        matched = existing.join(
            broadcast_if_small(latest.select("id")), "id", "left_semi"
        )
        latest = _get_latest_records(matched.unionByName(latest))
    target.upsert(latest, ["id"], version=load_no)


def _get_latest_records(records: DataFrame) -> DataFrame:
    order_by = ["modified_at", "object_key", "record_no"]
    latest = get_latest_per_key(
        records, ["id"], order_by, F.sum("versions").alias("all_versions")
    )
    return latest.withColumn("versions", col("all_versions")).drop("all_versions")
