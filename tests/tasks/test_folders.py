"""Tests for copying, archiving and finding files on the local filesystem."""

import bz2
import gzip
import io
import os
import shutil
import zipfile

import pytest
from pyspark.errors import PySparkException

from loadwright import tasks
from loadwright.errors import CheckFailed, ConfigurationError, DeliveryError
from loadwright.operators.bundles import BUNDLE_FORMATS
from loadwright.sources.objects import copy_files, move_files
from tests.support import assert_rows, frame, read_files, write_files

FILES = {
    "a.csv": b"id\n1\n",
    "_empty": b"",
    "deep/er/é %20.bin": bytes(range(256)) * 40,
    "deep/.hidden.gz": b"plain",
}


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "source", FILES)


def test_sync_folder_is_incremental_and_keeps_extra_files(spark, source, out):
    def run_sync(**settings):
        plan_df = tasks.sync_folder(spark, source=source, target=str(out), **settings)
        return {row.object_key: row.action for row in plan_df.collect()}

    assert (
        run_sync(dry_run=True) == dict.fromkeys(FILES, "copy_new") and not out.exists()
    )
    assert (
        set(run_sync(exclude=["deep/*"])) == set(read_files(out)) == {"a.csv", "_empty"}
    )
    write_files(out, {"a.csv": b"stale", "extra": b"stays"})
    os.utime(out / "a.csv", (0, 0))
    existing_file_actions = {"a.csv": "copy_changed", "_empty": "skip", "extra": "keep"}
    assert run_sync() == dict.fromkeys(FILES, "copy_new") | existing_file_actions
    assert read_files(out) == FILES | {"extra": b"stays"}
    assert set(run_sync().values()) == {"skip", "keep"}


def test_copy_failure_does_not_affect_other_files(spark, source, out):
    listing_df = frame(
        spark,
        "object_key string, size_bytes bigint",
        ("a.csv", 5),
        ("gone", 1),
        ("_empty", 9),
    )
    results_df = copy_files(listing_df, source, str(out)).selectExpr(
        "object_key", "bytes_transferred", "error IS NULL"
    )
    assert_rows(
        results_df, [("a.csv", 5, True), ("gone", None, False), ("_empty", None, False)]
    )
    assert read_files(out) == {"a.csv": FILES["a.csv"]}


@pytest.mark.parametrize(
    ("compression", "suffix", "module"), [("gzip", ".gz", gzip), ("bz2", ".bz2", bz2)]
)
def test_files_are_compressed_individually(
    spark, source, tmp_path, out, compression, suffix, module
):
    tasks.compress_files(spark, source=source, target=str(out), compression=compression)
    assert {
        name.removesuffix(suffix): module.decompress(body)
        for name, body in read_files(out).items()
    } == FILES
    tasks.unpack_folder(spark, source=str(out), target=f"{tmp_path}/restored")
    assert read_files(tmp_path / "restored") == FILES


@pytest.mark.parametrize("bundle_format", BUNDLE_FORMATS)
def test_bundles_extract_with_shutil_and_unpack_folder(
    spark, source, tmp_path, out, bundle_format
):
    report_df = tasks.pack_folder(
        spark,
        source=source,
        target=str(out),
        bundle_format=bundle_format,
        bundle_bytes=3000,
    )
    assert_rows(
        report_df, [(len(read_files(out)), sum(map(len, read_files(out).values())))]
    )
    assert len(read_files(out)) > 1
    for bundle in out.iterdir():
        shutil.unpack_archive(
            bundle,
            tmp_path / "standard",
            **({} if bundle_format == "zip" else {"filter": "data"}),
        )
    assert tasks.unpack_folder(
        spark, source=str(out), target=f"{tmp_path}/own"
    ).first().files == len(FILES)
    assert read_files(tmp_path / "standard") == read_files(tmp_path / "own") == FILES


def test_pack_folder_rejects_missing_source_or_existing_target(spark, source, out):
    for folders in (
        {"source": f"{source}/absent", "target": str(out)},
        {"source": source, "target": source},
    ):
        with pytest.raises(ConfigurationError):
            tasks.pack_folder(spark, **folders)


def test_unpack_folder_rejects_corrupt_archives_and_path_traversal(
    spark, tmp_path, out
):
    # Synthetic invalid archives: a truncated gzip file and a zip entry that points outside the target (Zip Slip).
    gzip_dir = write_files(
        tmp_path / "mixed",
        {"cut.gz": gzip.compress(b"text")[:-3], "ok.gz": gzip.compress(b"text")},
    )
    with pytest.raises(DeliveryError, match="cut.gz"):
        tasks.unpack_folder(spark, source=gzip_dir, target=str(out))
    zip_buf = io.BytesIO()
    with zipfile.ZipFile(zip_buf, "w") as bundle:
        bundle.writestr("../escaped", b"")
    with pytest.raises(PySparkException, match="no relative file name"):
        tasks.unpack_folder(
            spark,
            source=write_files(tmp_path / "z", {"a.zip": zip_buf.getvalue()}),
            target=str(out),
        )
    assert read_files(out) == {"ok": b"text"} and not (tmp_path / "escaped").exists()


def test_find_files_fails_unless_expectations_are_met(spark, tmp_path):
    files = {
        "summary_20240630.csv": b"id\n1\n",
        "summary_20240629.csv": b"other\n",
        "summary.csv": b"id\n",
    }
    settings = {
        "folder": write_files(tmp_path / "feed", files),
        "template": "summary_YYYYMMDD.csv",
        "max_age_hours": 1,
    }
    matched_df = tasks.find_files(spark, content_pattern="^id", **settings)
    assert_rows(
        matched_df.select("object_key", "size_bytes"), [("summary_20240630.csv", 5)]
    )
    for expectation in ({"expected_count": 1}, {"min_bytes": 7}):
        with pytest.raises(CheckFailed):
            tasks.find_files(spark, **settings, **expectation)


def test_feed_lands_one_file_per_rotation(spark, tmp_path, out):
    drop_dir = write_files(
        tmp_path / "drops",
        {"A#1_0.dat": b"first", "A#2_0.dat": b"second", "B#1_0.dat": b""},
    )

    def land_files():
        return tasks.land_next_files(spark, drops=drop_dir, zone=str(out)).select(
            "object_key", "action"
        )

    assert_rows(land_files(), [("A#1_0.dat", "land"), ("B#1_0.dat", "archive_empty")])
    assert_rows(land_files(), [("A#2_0.dat", "busy")])
    assert tasks.rotate_landing(spark, zone=str(out)).count() == 1
    assert_rows(land_files(), [("A#2_0.dat", "land")])
    assert read_files(out) == {
        "landing/A/op_date_ts=2/A#2_0.dat": b"second",
        "landing/archive/A/op_date_ts=1/A#1_0.dat": b"first",
        "landing/archive/B/op_date_ts=1/B#1_0.dat": b"",
    }


def test_move_files_is_idempotent_and_does_not_overwrite(spark, out):
    folder = write_files(out, {"a": b"a", "b": b"b", "taken": b"stays"})
    moves_df = frame(
        spark,
        "object_key string, new_key string",
        ("a", "new/a"),
        ("b", "taken"),
        ("absent", "c"),
    )
    for _ in range(2):
        results_df = move_files(moves_df, folder, folder).selectExpr(
            "object_key", "error IS NULL"
        )
        assert_rows(results_df, [("a", True), ("b", False), ("absent", False)])
    assert read_files(out) == {"new/a": b"a", "b": b"b", "taken": b"stays"}


def test_new_files_are_ingested_exactly_once(spark, tmp_path, out):
    for name, content in (
        ("a.csv", b'id,name\n1,"two\nlines"\n'),
        ("b.csv", b"id,name\n2,\n"),
    ):
        input_dir = write_files(tmp_path / "watched", {name: content})
        settings = {"schema": "id int, name string", "file_format": "csv"}
        ingested_df = tasks.ingest_new_files(
            spark, watched=input_dir, output=str(out), **settings
        )
    assert_rows(ingested_df, [(1, "two\nlines"), (2, None)])
