"""Sync the advertising platform's customer lists with their snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from loadwright.functions.paths import sanitise_folder_name
from loadwright.operators.audiences import (
    get_current_members,
    compute_delta_history,
    compute_latest_delta,
    build_match_records,
    build_sync_operations,
)
from loadwright.session import run_concurrently
from loadwright.sources.datasets import materialize_partitioned, write_dataset
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder


def audience_email_delta(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare each list's two latest snapshots by email.

    Writes the changed rows as CSV to ``delta/change=add`` and ``delta/change=remove``, omitting empty partitions,
    and the row and email counts per list to ``counts``.
    """
    output = resolve_output_folder(spark, output, "audience_email_delta")
    members = read_table(spark, tables, "audience_members")
    identifier_columns = [
        name for name in members.columns if name not in ("list_name", "snapshot_date")
    ]
    delta = checkpoint(
        compute_latest_delta(members, "email").select(
            "list_name", "change", *identifier_columns
        )
    )
    counts = delta.groupBy("list_name", "change").agg(
        count_distinct("email").alias("emails"), count("*").alias("rows")
    )
    write_tasks = [
        lambda: write_dataset(
            delta,
            f"{output}/delta",
            "csv",
            mode="replace",
            partition_by=["change"],
            few_folders=True,
        ),
        lambda: write_dataset(counts, f"{output}/counts", "json", mode="replace"),
    ]
    run_concurrently(spark, write_tasks)
    return delta


def audience_delta_history(spark: SparkSession, tables: str) -> DataFrame:
    """Count the emails and rows added to and removed from each list between consecutive snapshots."""
    history = compute_delta_history(
        read_table(spark, tables, "audience_members"), "email"
    )
    return history.withColumnsRenamed(
        {"keys": "emails", "new_keys": "new_emails", "removed_keys": "removed_emails"}
    )


def audience_match_upload(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the hashed identifiers of each list's current members to ``uploads`` and its user count to ``counts``."""
    output = resolve_output_folder(spark, output, "audience_match_upload")
    members = get_current_members(read_table(spark, tables, "audience_members"))
    counts = members.groupBy("list_name").agg(count("*").alias("users"))
    write_dataset(counts, f"{output}/counts", "json", mode="replace")
    return _store_partitioned_by_list(build_match_records(members), f"{output}/uploads")


def audience_list_sync(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the create, add and remove jobs that replay each list's history, and write one partition per job."""
    output = resolve_output_folder(spark, output, "audience_list_sync")
    operations = build_sync_operations(
        read_table(spark, tables, "audience_members"), "email"
    )
    return _store_partitioned_by_list(
        operations, f"{output}/operations", "snapshot_date", "job_type"
    )


def _store_partitioned_by_list(
    df: DataFrame, path: str, *subpartition_columns: str
) -> DataFrame:
    output_df = df.withColumn("list", sanitise_folder_name(col("list_name")))
    return materialize_partitioned(
        output_df, path, ["list", *subpartition_columns]
    ).drop("list")
