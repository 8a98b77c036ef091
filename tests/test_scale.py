"""Scalability tests: scan pruning, shuffle avoidance, data skew handling, and idempotent task retries."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id, when

from loadwright.operators import joins, merge, offsets, ordering, uploads
from loadwright.operators.callbacks import push_batches
from loadwright.operators.change_log import ChangeLog
from loadwright.operators.joins import BROADCAST_LIMIT_SETTING
from loadwright.plans import all_jobs
from loadwright.plans.policies.inputs import with_endorsements
from loadwright.sources.datasets import write_dataset
from loadwright.sources.objects import write_objects
from loadwright.sources.partitions import write_text_in_folders
from loadwright.sources.versioned import VersionedTable
from loadwright.workspace import checkpoint
from tests.support import (
    assert_rows,
    data_files,
    executed_plan,
    frame,
    read_files,
    settings,
)

ROW_COUNT = 60_000

# Spark configs that simulate large-table behavior on small test data.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of the rows have key 0."""
    key = when(col("id") % 10 == 0, col("id")).otherwise(0)
    return spark.range(ROW_COUNT, numPartitions=8).withColumn("key", key)


def columns_read(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def broadcast_join_types(df):
    return re.findall(r"BroadcastHashJoin .*?\], (\w+), Build", executed_plan(df))


def max_partition_row_count(df):
    return (
        checkpoint(df)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        (
            "daily_signup_activity",
            "GreaterThanOrEqual(created_at",
            {"email", "created_at"},
        ),
        (
            "text_record_checks",
            "EqualTo(bucket_name,stage)",
            {"bucket_name", "object_key", "body"},
        ),
        (
            "retention_expiry",
            "",
            {"bucket_name", "object_key", "size_bytes", "modified_at"},
        ),
        ("topic_metadata", "", {"topic", "partition_id", "msg_offset"}),
        (
            "audit_task_durations",
            "In(event_type",
            {"dag_id", "run_id", "task_id", "event_type", "event_ts"},
        ),
    ],
)
def test_job_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, small, name, pushed_filter, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = re.findall(
            "FileScan.*", executed_plan(all_jobs()[name](spark, small.path))
        )
    assert pushed_filter in scan.partition("PushedFilters")[2]
    assert columns_read(scan) == columns


def test_uploads_are_scanned_once(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = re.findall(
            "FileScan.*",
            executed_plan(all_jobs()["csv_upload_validation"](spark, small.path)),
        )
    assert "EqualTo(bucket_name,uploads)" in scan and columns_read(scan) == {
        "bucket_name",
        "object_key",
        "body",
    }


def test_offset_bounds_are_pushed_down_to_scan(spark, small):
    ranges = frame(
        spark,
        "topic string, partition_id bigint, start_offset bigint, end_offset bigint",
        ("a", 3, 70, 90),
    )
    messages = spark.read.parquet(f"{small.path}/topic_messages.parquet").where(
        offsets.build_pushdown_filter(ranges)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = executed_plan(messages).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(msg_offset,70)" in pushed_filters
        and "LessThanOrEqual(msg_offset,90)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["profile_approx_distinct", "profile_approx_quartiles"]
)
def test_sketch_jobs_scan_once_without_coalesce(spark, small, name):
    plan = executed_plan(all_jobs()[name](spark, small.path))
    assert plan.count("FileScan") == 1 and "Coalesce " not in plan


def test_endorsements_are_shuffled_once(spark, small):
    tables = [
        spark.read.parquet(f"{small.path}/{name}.parquet")
        for name in ("policy_history", "policy_endorsements")
    ]
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(with_endorsements(*tables))
    assert plan.count("Exchange ") == plan.count("FileScan") == 3


@pytest.mark.parametrize(
    "name",
    [
        "row_routing",
        "crm_upload_format",
        "page_security_tags",
        "response_path_checks",
        "document_chunks",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small, name):
    assert not re.search(
        "Exchange|Python|InArrow", executed_plan(all_jobs()[name](spark, small.path))
    )


@pytest.mark.parametrize(
    "name",
    [
        "ad_price_assets",
        "audience_email_delta",
        "audience_list_sync",
        "crm_apply_changes",
        "crm_upsert_by_external_id",
        "policy_business_metrics",
        "policy_extract",
        "stream_contact_upsert",
        "topic_policy_merge",
        "topic_schema_sample_check",
    ],
)
def test_results_match_with_and_without_broadcast_joins(spark, small, name):
    job = all_jobs()[name]
    with settings(spark, NO_BROADCAST_CONF):
        shuffle_join_rows = job(spark, small.path).collect()
    assert_rows(job(spark, small.path), shuffle_join_rows)


@pytest.mark.parametrize("measured", [joins.broadcast_if_small, joins.lookup_side])
def test_broadcast_threshold_uses_in_memory_size_not_file_size(
    spark, skewed, out, measured
):
    spark.range(100).select(
        col("id").alias("key"), repeat(lit("x"), 10_000).alias("text")
    ).write.parquet(str(out))
    assert sum(file.stat().st_size for file in data_files(out)) < 500_000
    for limit, is_broadcast in (("2000000", True), ("500000", False)):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            joined = skewed.join(
                measured(spark.read.parquet(str(out))), "key", "left"
            ).agg(count("text"))
            assert ("BroadcastHashJoin" in executed_plan(joined)) == is_broadcast


def test_skew_join_is_used_when_aggregate_cannot_be_broadcast(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in executed_plan(
            skewed.join(joins.lookup_side(skewed.groupBy("key").count()), "key")
        )


def test_small_upsert_does_not_shuffle_or_rewrite_target_table(spark, skewed, out):
    changes = spark.range(ROW_COUNT - 2, ROW_COUNT + 2).withColumn("new", lit(True))
    table = VersionedTable(spark, str(out))
    table.write(skewed)
    base_files = read_files(out / "data")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upserted = merge.upsert(skewed, changes, ["id"])
        stored = table.upsert(changes, ["id"])
        assert (
            broadcast_join_types(upserted)
            == broadcast_join_types(stored)
            == ["LeftAnti"]
        )
    added_files = [
        file
        for file in data_files(out / "data")
        if str(file.relative_to(out / "data")) not in base_files
    ]
    assert base_files.items() <= read_files(out / "data").items()
    assert sum(pq.read_metadata(file).num_rows for file in added_files) == 2 * 4
    for result in (upserted, stored):
        assert (result.count(), result.where("new").count()) == (ROW_COUNT + 2, 4)


def test_ordered_operations_distribute_hot_key_across_partitions(spark, skewed):
    records = skewed.withColumn(
        "operation", when(col("id") % 3 == 0, "delete").otherwise("insert")
    )
    with settings(spark, NO_COALESCE_CONF):
        results = ChangeLog("key", "id", "operation", []).results(
            skewed.limit(0), records
        )
        numbered = ordering.with_group_row_number(skewed, ["key"], ["id"], "number")
        assert max_partition_row_count(results) < ROW_COUNT / 3
        assert max_partition_row_count(numbered) < ROW_COUNT / 3
    hot_key_ids = [row_id for row_id in range(ROW_COUNT) if row_id % 10 or row_id == 0]
    assert_rows(
        numbered.where("key = 0").select("number", "id"), enumerate(hot_key_ids, 1)
    )


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
def test_push_batches_shuffles_once_without_equi_join(spark, skewed, limits):
    with settings(spark, limits):
        results = push_batches(skewed, "id", 200, lambda batch_no, rows: None)
        plan = executed_plan(results)
    assert len(re.findall(r"\bExchange ", plan)) == 1 and not re.search(
        "HashJoin|MergeJoin", plan
    )
    assert_rows(
        results,
        [
            (start // 200, start, start + 199, 200, True, 0, None)
            for start in range(0, ROW_COUNT, 200)
        ],
    )


@pytest.mark.parametrize(("max_concurrent", "tasks"), [(None, 5), (3, 3)])
def test_push_batches_balances_partitions_within_concurrency_limit(
    spark, skewed, max_concurrent, tasks
):
    sparse = skewed.withColumn("key", col("id") * col("id"))
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "5"}):
        results = push_batches(
            sparse,
            "key",
            200,
            lambda batch_no, rows: None,
            max_concurrent=max_concurrent,
        )
        partition_row_counts = dict(
            checkpoint(results).groupBy(spark_partition_id()).sum("row_count").collect()
        )
    assert (
        len(partition_row_counts) == tasks
        and max(partition_row_counts.values()) <= ROW_COUNT / tasks + 200
    )


def test_skewed_output_partition_is_written_by_multiple_tasks(spark, skewed, out):
    with settings(spark, SMALL_PARTITIONS_CONF):
        write_dataset(
            skewed.withColumn("hot", col("key") == 0), str(out), partition_by=["hot"]
        )
    assert len(data_files(out / "hot=true")) > 2


@pytest.mark.parametrize(("few_folders", "files"), [(True, 8), (False, 1)])
def test_write_dataset_shuffles_only_for_many_output_partitions(
    spark, skewed, out, few_folders, files
):
    write_dataset(
        skewed.withColumn("hot", col("key") == 0),
        str(out),
        partition_by=["hot"],
        few_folders=few_folders,
    )
    assert len(data_files(out / "hot=false")) == files


def test_text_write_salts_skewed_day_across_tasks(spark, skewed, out):
    day = when(col("id") < 10, "quiet").otherwise("busy")
    with settings(spark, NO_COALESCE_CONF):
        write_text_in_folders(
            skewed, str(out), col("id").cast("string"), day, "id", records_per_file=5000
        )
    tasks = {
        name: {file.name[: len("part-00000")] for file in data_files(out / name)}
        for name in ("quiet", "busy")
    }
    assert len(tasks["quiet"]) == 1 and len(tasks["busy"]) > 3
    assert spark.read.text(f"{out}/*").distinct().count() == ROW_COUNT


@pytest.mark.parametrize("suffix", [".csv", ".json"])
def test_large_upload_is_distributed_across_partitions(spark, suffix):
    padding = "x" * 4000
    bodies = {
        ".csv": "id,name\n"
        + "".join(f"{row_id},{padding}\n" for row_id in range(1000)),
        ".json": json.dumps(
            [{"id": row_id, "name": padding} for row_id in range(1000)]
        ),
    }
    body = bodies[suffix].encode()
    files = frame(
        spark,
        "object_key string, size_bytes bigint, body binary",
        (f"huge{suffix}", len(body), body),
    )
    records = uploads.read_uploads(files, "id bigint", [suffix]).select(
        "record_no", "id"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert max_partition_row_count(records) < 1000 / 3
    assert_rows(records, [(row_id + 1, row_id) for row_id in range(1000)])


def test_retried_tasks_write_and_count_each_row_once(spark, out):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    files = spark.range(20, numPartitions=2).selectExpr(
        "string(id) AS object_key", "binary(string(id)) AS body"
    )
    flaky = files.mapInArrow(fail_at_end_of_first_attempt, files.schema)
    assert (
        write_dataset(flaky, f"{out}/dataset")
        == write_objects(flaky, f"{out}/files")
        == 20
    )
    assert_rows(spark.read.parquet(f"{out}/dataset"), files)
    assert_rows(VersionedTable(spark, f"{out}/table").write(flaky), files)
    assert_rows(read_files(out / "files").items(), files)
