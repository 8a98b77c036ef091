"""Directory sync and copy verification jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from loadwright.functions.columns import sum_or_zero
from loadwright.operators.listings import (
    filter_by_bucket,
    is_copy,
    plan_sync,
    apply_sync_to_listing,
    verify_copy,
)
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder


def directory_sync(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    source_bucket: str = "reports",
    target_bucket: str = "remote",
    include: Sequence[str] = ("*.csv", "*.txt"),
    exclude: Sequence[str] = ("*/drafts/*",),
    delete_extra: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Plan which files to copy, skip and delete so that the target mirrors the source.

    The ``plan`` and its metrics are always written. The post-sync ``target_listing`` is skipped on a dry run.
    """
    output = resolve_output_folder(spark, output, "directory_sync")
    objects = read_table(spark, tables, "stored_objects").drop("body")
    source, target = (
        filter_by_bucket(objects, bucket).drop("bucket_name")
        for bucket in (source_bucket, target_bucket)
    )
    metrics = Observation()
    observed_plan = plan_sync(source, target, include, exclude, delete_extra).observe(
        metrics,
        count_if(is_copy(col("action"))).alias("files_copied"),
        count_if(col("action") == "delete").alias("files_deleted"),
        sum_or_zero("bytes_to_copy").alias("bytes_copied"),
    )
    plan = store(observed_plan, f"{output}/plan")
    if not dry_run:
        store(apply_sync_to_listing(source, target, plan), f"{output}/target_listing")
    write_report(spark, output, dry_run=dry_run, **metrics.get)
    return plan


def copy_verification(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    source_bucket: str = "reports",
    copy_bucket: str = "remote",
) -> DataFrame:
    """Verify a copy by file presence, size and checksum, and report file counts and total bytes for both buckets."""
    output = resolve_output_folder(spark, output, "copy_verification")
    objects = read_table(spark, tables, "stored_objects")
    metrics = Observation()
    comparison = verify_copy(
        filter_by_bucket(objects, source_bucket), filter_by_bucket(objects, copy_bucket)
    ).observe(
        metrics,
        *(count(f"{side}_bytes").alias(f"{side}_files") for side in ("source", "copy")),
        *(
            sum_or_zero(f"{side}_bytes").alias(f"{side}_bytes")
            for side in ("source", "copy")
        ),
    )
    results = store(comparison.drop("source_bytes", "copy_bytes"), f"{output}/verdicts")
    write_report(spark, output, **metrics.get)
    return results
