"""Tests for datasets, object folders, versioned tables and archives."""

import itertools
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, repeat

from loadwright.errors import ConfigurationError, DeliveryError, TableStateError
from loadwright.sources import archives, datasets
from loadwright.sources.extracts import PublishedSource, build_extract
from loadwright.sources.objects import list_folder, write_objects
from loadwright.sources.partitions import read_partition_slice
from loadwright.sources.vector_table import VectorTable
from loadwright.sources.versioned import VersionedTable
from loadwright.tasks import compact_table
from tests.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    data_files,
    frame,
    read_files,
    read_json,
    write_files,
)

OBJECT_SCHEMA = "object_key string, body binary"


@pytest.mark.parametrize(
    ("separator", "header"), [(",", True), ("|", False), ("\x01", False)]
)
def test_csv_round_trip_preserves_values(spark, out, separator, header):
    special_chars = ['"', "\\", "\r", "\n", " ", "#", "\0", "\ufeff", separator]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(chars)
            for length in (1, 2, 3)
            for chars in itertools.product(special_chars, repeat=length)
        ),
    ]
    df = frame(spark, "first string, last string", *zip(texts, texts))
    assert datasets.write_dataset(
        df, str(out), "csv", header=header, separator=separator
    ) == len(texts)
    assert_rows(
        datasets.read_dataset(
            spark, str(out), "csv", df.schema, header=header, separator=separator
        ),
        df,
    )


def test_plain_text_has_one_line_per_row(spark, out):
    datasets.write_dataset(
        frame(spark, "a int, b string", (1, "x\ny"), (None, "z")),
        str(out),
        "txt",
        compression="bzip2",
    )
    assert_rows(
        datasets.read_dataset(spark, str(out), "text", ""), [("1,x\\ny",), (",z",)]
    )


def test_rejects_unsupported_formats_and_existing_folders(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        datasets.write_dataset(spark.range(1), f"{tmp_path}/new", "xml")
    with pytest.raises(PySparkException):
        datasets.write_dataset(spark.range(1), str(tmp_path))
    for path in ("a.xlsx", "a"):
        with pytest.raises(ConfigurationError):
            datasets.read_by_suffix(spark, path)


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("a.CSV", 'id,name\r\n1,"x, ""y"""\r\n'),
        ("a.json", '{\n"id": 1, "name": "x, \\"y\\""}'),
        ("b.json", '[{"id": 1, "name": "x, \\"y\\""}]'),
        ("a.jsonl", '{"id": 1, "name": "x, \\"y\\""}\n'),
    ],
)
def test_read_by_suffix_infers_file_format(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content.encode())
    assert_rows(datasets.read_by_suffix(spark, f"{tmp_path}/{name}"), [(1, 'x, "y"')])


def test_replace_mode_backs_up_existing_files(spark, tmp_path, out):
    write_files(out, {"notes.txt": b"somebody else's file"})
    for row_count in (3, 2):
        datasets.write_dataset(spark.range(row_count), str(out), mode="replace")
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 2
    )
    backups = {
        (folder / "notes.txt").exists(): folder
        for folder in (tmp_path / "_replaced").iterdir()
    }
    assert read_files(backups[True]) == {"notes.txt": b"somebody else's file"}
    assert spark.read.parquet(str(backups[False])).count() == 3


def test_archive_restores_file_exceeding_default_json_string_limit(spark, out):
    body = repeat(lit("x"), 21_000_000).cast("binary").alias("body")
    archives.write_archive(
        spark.range(1).select(lit("large").alias("object_key"), body), str(out)
    )
    assert_rows(
        archives.read_archive(spark, str(out)).drop("body"), [("large", 21_000_000)]
    )


def test_versioned_table_append_does_not_rewrite_files(spark, out):
    table = VersionedTable(spark, str(out))
    initial_files = set(table.append(spark.range(2)).inputFiles())
    assert initial_files < set(table.append(spark.range(1, 3)).inputFiles())
    assert_rows(table.read(), [(0,), (1,), (1,), (2,)])
    assert table.read(1).count() == 2 and table.superseded_folders() == []
    table.write(table.read().distinct())
    assert len(table.superseded_folders()) == 2


def test_upserts_and_deletes_are_merged_on_read_and_on_compaction(spark, out):
    table = VersionedTable(spark, str(out))
    schema = "id int, part string"
    table.write(
        frame(
            spark, schema, (1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "d")
        )
    )
    table.upsert(
        frame(spark, schema, (1, "b"), (None, "e")),
        ["id"],
        deleting=frame(spark, "part string", ("b",)),
    )
    table.delete(frame(spark, "id bigint", (2,), (4,), (9,)))
    expected = [(1, "b", None), (2, "back", True), (None, "d", None), (None, "e", None)]
    assert_rows(
        table.append(frame(spark, f"{schema}, added boolean", (2, "back", True))),
        expected,
    )
    assert_rows(
        table.upsert(frame(spark, schema, (1, "repeated step")), ["id"], version=4),
        expected,
    )
    assert table.read(1).count() == 6 and table.superseded_folders() == []

    assert (
        compact_table(spark, table=str(out)).count() == 5
        and table.latest_version() == 4
    )
    assert_rows(table.read(), expected)
    assert_rows(table.delete(frame(spark, "id int", (1,))), expected[1:])


def test_sql_query_takes_precedence_over_location(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert datasets.read_source(spark, "table", "three_rows").count() == 3
    assert (
        datasets.read_source(spark, "table", "three_rows", sql_query="SELECT 1").count()
        == 1
    )


def test_read_partition_slice_prunes_out_of_range_partitions(spark, out):
    df = frame(
        spark,
        "id int, day string",
        *enumerate(["08", "1", "10", "2", "20", "1/x", None]),
    )
    datasets.write_dataset(df, str(out), partition_by=["day"])
    # Add a corrupt file so that the read fails unless this partition is pruned.
    (out / "day=20" / "damaged.parquet").write_bytes(b"not Parquet")
    assert_rows(
        read_partition_slice(spark, str(out), df.schema, "day", "1", "2"),
        [(1, "1"), (2, "10"), (3, "2"), (5, "1/x")],
    )
    assert read_partition_slice(spark, str(out), df.schema, "day", "3", "4").isEmpty()


def test_write_objects_and_list_folder_round_trip(spark, out):
    objects = [("a b/é%20#1.gz", b"\x00\xff"), ("c.txt", b"text")]
    folder = f"{out}/with space"
    assert (
        write_objects(
            frame(spark, OBJECT_SCHEMA, *objects, ("unfetched", None)), folder
        )
        == 2
    )
    listing_df = list_folder(spark, folder)
    assert_rows(listing_df.select("object_key", "body"), objects)
    assert abs(
        listing_df.first().modified_at - datetime.now(timezone.utc).replace(tzinfo=None)
    ) < timedelta(minutes=5)
    assert_rows(
        list_folder(spark, folder, "*.txt").select("object_key", "size_bytes"),
        [("c.txt", 4)],
    )


@pytest.mark.parametrize("key", ["../escaped", "/absolute", "folder/"])
def test_write_objects_rejects_unsafe_keys(spark, out, key):
    with pytest.raises(PySparkException, match="no relative file name"):
        write_objects(frame(spark, OBJECT_SCHEMA, (key, b"")), str(out))


def test_failed_write_leaves_latest_version_readable(spark, out):
    table = VersionedTable(spark, str(out))
    assert table.read() is None
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(3).select(
                raise_error("stopped for the test").cast("bigint").alias("id")
            )
        )
    assert (table.latest_version(), table.read().count()) == (1, 3)
    assert table.write(table.read().where("id > 0")).count() == 2
    assert table.write(spark.range(9), version=2).count() == 2
    assert [folder.rpartition("/")[2][:8] for folder in table.superseded_folders()] == [
        "00000001"
    ]


def test_archive_verification_fails_on_content_mismatch(spark, out, monkeypatch):
    real_read = archives.read_archive
    # Simulate corruption by restoring different bytes of the same length.
    monkeypatch.setattr(
        archives,
        "read_archive",
        lambda *args: real_read(*args).withColumn("body", lit(b"b")),
    )
    with pytest.raises(DeliveryError):
        archives.archive_with_index(
            frame(spark, OBJECT_SCHEMA, ("key", b"a")), str(out)
        )
    assert read_json(out / "verification.json")["verified"] is False


def test_build_extract_unions_inputs_by_column_name(spark, tmp_path, out):
    frame(spark, "id int, a string", (1, "a")).write.parquet(f"{tmp_path}/first")
    frame(spark, "b string, id int", ("b", 2)).write.parquet(f"{tmp_path}/second")
    extract_df = build_extract(
        spark,
        [f"{tmp_path}/second", f"{tmp_path}/first"],
        str(out),
        source_column="source",
    )
    assert_rows(
        extract_df.select("id", "a", "b", "source"),
        [(1, "a", None, "first"), (2, None, "b", "second")],
    )
    assert read_json(out / "report.json") == {"inputs": 2, "rows": 2}


def test_upsert_skips_oversized_file(spark, tmp_path, out):
    source = PublishedSource(spark, str(out), ["id"])
    small_path = f"{tmp_path}/small"
    large_path = f"{tmp_path}/large"
    spark.range(1, 3, numPartitions=1).write.parquet(small_path)
    spark.range(50_000).write.parquet(large_path)
    with pytest.raises(TableStateError):
        source.deliver_files([small_path], "upsert")
    source.deliver(spark.range(2), "publish")
    delivery = source.deliver_files(
        [small_path, large_path], "upsert", max_file_bytes=10_000
    )
    assert (delivery.applied, delivery.failed) == ([small_path], [large_path])
    assert_rows(source.table.read(), [(0,), (1,), (2,)])


def test_vector_load_reports_missing_vectors_and_is_idempotent(spark, out):
    documents_df = frame(
        spark, "id int, text string", (1, "a"), (2, None), (3, "c"), (4, "d")
    )
    vectors_df = frame(
        spark, "id int, embedding array<float>", (1, [2.0, 1.0]), (2, [1.0]), (3, [])
    )
    table = VectorTable(spark, f"{out}/table", "id")
    for _ in range(2):
        assert_rows(
            table.load_supplied(documents_df, vectors_df, f"{out}/stage"),
            [(1, "a", [2.0, 1.0])],
        )
    assert_rows(
        spark.read.parquet(f"{out}/stage/status=no_vector").select("id"), [(3,), (4,)]
    )
    assert len(data_files(out / "table" / "commits")) == 2
