"""File archiving and retention jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.paths import has_suffix
from loadwright.operators.listings import (
    summarize_expiry_by_folder,
    filter_by_bucket,
    is_expired,
)
from loadwright.plans import AS_OF
from loadwright.sources.archives import ArchiveJob, archive_batch, archive_with_index
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

EXTRACT_SUFFIXES = (".txt", ".txt.gz", ".json")
CODEC_BY_BUCKET = {
    "uploads": "gzip",
    "docs": "bzip2",
    "vault": "gzip",
    "reports": "gzip",
}


def extract_archive_index(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "stage",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Archive the processed extract files, verify the archive, and return its checksum index."""
    output = resolve_output_folder(spark, output, "extract_archive_index")
    staged = filter_by_bucket(read_table(spark, tables, "stored_objects"), bucket)
    extracts = staged.where(has_suffix(col("object_key"), EXTRACT_SUFFIXES))
    folder = f"archive/{as_of:%Y-%m-%d}"
    return archive_with_index(extracts, f"{output}/{folder}", key_prefix=f"{folder}/")


def batch_archive_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    codecs: Mapping[str, str] = CODEC_BY_BUCKET,
) -> DataFrame:
    """Archive each bucket separately and report sizes and compression ratios per job and in total."""
    output = resolve_output_folder(spark, output, "batch_archive_report")
    objects = read_table(spark, tables, "stored_objects")
    jobs = [
        ArchiveJob(
            bucket,
            filter_by_bucket(objects, bucket),
            f"{output}/archives/{bucket}",
            codec,
        )
        for bucket, codec in codecs.items()
    ]
    report = archive_batch(spark, jobs).withColumnRenamed("name", "bucket_name")
    errors = report.where(col("error").isNotNull()).select("bucket_name", "error")
    write_report(spark, output, jobs=len(jobs), errors=dict(errors.collect()))
    return report.drop("error")


def retention_expiry(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    retention_days: int = 90,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Summarize objects past the retention period by folder. They are listed in ``expiring`` but not deleted."""
    output = resolve_output_folder(spark, output, "retention_expiry")
    objects = read_table(spark, tables, "stored_objects").drop("body", "content_md5")
    store(objects.where(is_expired(as_of, retention_days)), f"{output}/expiring")
    return summarize_expiry_by_folder(objects, as_of, retention_days)
