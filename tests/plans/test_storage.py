"""Test the object listings and archives written by the storage jobs."""

import gzip
import random
import zipfile
from datetime import datetime, timedelta
from hashlib import sha256

import pytest

from loadwright.errors import DeliveryError
from loadwright.plans import get_all_jobs, storage
from loadwright.plans.storage import bundles
from loadwright.sources.archives import read_archive
from tests.support import (
    NOON,
    assert_equals_sql,
    assert_rows,
    data_files,
    frame,
    read_files,
    read_json,
    make_object_row,
)

OBJECT_METADATA_COLUMNS = ("bucket_name", "object_key", "size_bytes")


def test_mainframe_landing_compares_keys_literally(spark, made, out):
    source_files = {
        "A.B#1_0.dat": "x",
        "A%#1_0.dat": "x",
        "x/y#R#2/3_0.dat": "x",
        "E#4": "",
        "E#5": "x",
        "#": "x",
        "none": "x",
    }
    raw_keys = [
        "landing/AxB/op_date_ts=1/f",
        "landing/A%/op_date_ts=",
        "landing/archive/x/y/op_date_ts=2/3/f",
    ]
    made.add(
        "stored_objects",
        [make_object_row("mainframe", key, body) for key, body in source_files.items()],
    )
    made.add(
        "stored_objects",
        [
            make_object_row("raw", key)
            for key in [*raw_keys, "landing/archive/A.B/op_date_ts=11/f"]
        ],
    )
    made.add(
        "stored_objects",
        [
            make_object_row(
                "mainframe",
                "A.B#0_9.dat",
                "x",
                modified_at=NOON + timedelta(microseconds=1),
            )
        ],
    )
    job = storage.mainframe_file_landing
    assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))

    listing = {
        tuple(row)
        for row in spark.read.parquet(f"{out}/listing")
        .select(*OBJECT_METADATA_COLUMNS)
        .collect()
    }
    assert len(listing) == len(made.rows("stored_objects"))
    assert {
        ("raw", "landing/A.B/op_date_ts=1/A.B#1_0.dat", 1),
        ("raw", "landing/archive/E/op_date_ts=4/E#4", 0),
    } < listing
    assert ("mainframe", "A.B#1_0.dat", 1) not in listing
    assert (
        job(spark, made.path, pick="newest").where("feed = 'A.B'").first().object_key
        == "A.B#0_9.dat"
    )


def test_rotation_overwrites_archived_files_and_preserves_unrelated_files(
    spark, made, out
):
    files = {
        "landing/a/landing/b": "new",
        "landing/archive/a/landing/b": "",
        "landing/archived": "x",
        "Landing/c": "x",
    }
    made.add(
        "stored_objects",
        [make_object_row("raw", key, body) for key, body in files.items()]
        + [make_object_row("docs", "landing/d")],
    )
    job = storage.landing_rotation
    assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))
    assert_rows(
        spark.read.parquet(f"{out}/listing").select(*OBJECT_METADATA_COLUMNS),
        [
            ("raw", "landing/archive/a/landing/b", 3),
            ("raw", "landing/archive/archived", 1),
            ("raw", "Landing/c", 1),
            ("docs", "landing/d", 0),
        ],
    )
    assert job(spark, made.path, str(out), archive=False).isEmpty()
    assert spark.read.parquet(f"{out}/listing").count() == 5


def test_dry_run_after_sync_skips_all_files(spark, small, made, out):
    actions = [
        row.action
        for row in storage.directory_sync(spark, small.path, str(out)).collect()
    ]
    report = read_json(out / "report.json")
    assert (
        report["files_copied"]
        == actions.count("copy_new") + actions.count("copy_changed")
        > 0
    )
    assert report["files_deleted"] == actions.count("delete")

    target_objects = [
        {**row.asDict(), "bucket_name": "remote"}
        for row in spark.read.parquet(f"{out}/target_listing").collect()
    ]
    made.add("stored_objects", small.objects("reports") + target_objects)
    dry_run_df = storage.directory_sync(spark, made.path, f"{out}/again", dry_run=True)
    assert {row.action for row in dry_run_df.collect()} == {"skip"}
    assert not (out / "again" / "target_listing").exists()


def test_copy_verification_reports_source_and_copy_totals(spark, small, out):
    storage.copy_verification(spark, small.path, str(out))
    report = read_json(out / "report.json")
    for side, bucket in (("source", "reports"), ("copy", "remote")):
        sizes = [file["size_bytes"] for file in small.objects(bucket)]
        assert (report[f"{side}_files"], report[f"{side}_bytes"]) == (
            len(sizes),
            sum(sizes),
        )


def test_batch_archive_report(spark, sample, out):
    report = storage.batch_archive_report(spark, sample.path, str(out)).collect()
    job_stats = []
    for index, bucket in enumerate(("uploads", "docs", "vault", "reports")):
        entries = [
            (file["object_key"], file["body"])
            for file in sample.objects(bucket)
            if file["body"] is not None
        ]
        archive_files = data_files(out / "archives" / bucket)
        sizes = sum(len(body) for _, body in entries), sum(
            file.stat().st_size for file in archive_files
        )
        job_stats.append((index, bucket, bool(entries), len(entries), *sizes))
        if entries:
            assert {file.suffix for file in archive_files} == {
                ".bz2" if bucket == "docs" else ".gz"
            }
            assert_rows(
                read_archive(spark, f"{out}/archives/{bucket}").drop("size_bytes"),
                entries,
            )
    job_stats.append(
        (
            -1,
            None,
            False,
            *(
                sum(row[metric_index] for row in job_stats)
                for metric_index in (3, 4, 5)
            ),
        )
    )
    assert_rows(
        report,
        [(*row, (row[4] - row[5]) / row[4] if row[4] else 0.0) for row in job_stats],
    )
    assert list(read_json(out / "report.json")["errors"]) == ["vault"]


def test_archiving_is_idempotent(spark, made, out):
    made.add(
        "stored_objects",
        [
            make_object_row("stage", "a.txt", b"\xff\x00\n"),
            make_object_row("stage", "b.json"),
            make_object_row("stage", "c.txt", None),
        ],
    )
    job = storage.extract_archive_index
    archive_dir = out / "archive" / "2024-07-01"
    for _ in range(2):
        assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))
    assert read_archive(spark, f"{archive_dir}/entries").count() == 2
    verification = read_json(archive_dir / "verification.json")
    assert (
        verification["verified"],
        verification["complete"],
        verification["unreadable"],
    ) == (True, False, 1)
    assert sorted(out.rglob("*.gz")) == data_files(archive_dir / "entries")

    made.add("stored_objects", [make_object_row("stage", "d.txt", "new")])
    assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))


@pytest.mark.parametrize(
    ("job", "folder", "count"),
    [
        (storage.retention_expiry, "expiring", "expired_files"),
        (storage.file_pattern_watch, "files/valid=true", "valid_files"),
    ],
)
def test_reported_file_count_matches_listing(spark, small, out, job, folder, count):
    reported_count = sum(
        row[count] for row in job(spark, small.path, str(out)).collect()
    )
    assert spark.read.parquet(f"{out}/{folder}").count() == reported_count > 0


def test_bucket_bundle_export(spark, sample, made, out):
    edge_cases = [
        make_object_row("reports", "folder/"),
        make_object_row("reports", "é", b"\xff", modified_at=datetime(1969, 1, 1)),
    ]
    made.add("stored_objects", sample.objects("reports") + edge_cases)
    bodies = {
        file["object_key"]: file["body"]
        for file in made.objects("reports")
        if file["body"] is not None
    }
    del bodies["folder/"]
    storage.bucket_bundle_export(spark, made.path, str(out), bundle_bytes=10_000)
    index_df = storage.bucket_bundle_export(
        spark, made.path, str(out), bundle_bytes=50_000
    )

    members = []
    for path in (out / "bundles").glob("*.zip"):
        with zipfile.ZipFile(path) as bundle:
            members += [
                (name, path.name, bundle.read(name)) for name in bundle.namelist()
            ]
    assert sorted((name, body) for name, _, body in members) == sorted(bodies.items())
    assert_rows(
        index_df,
        [
            (name, bundle, len(body), sha256(body).hexdigest())
            for name, bundle, body in members
        ],
    )
    assert (
        read_json(out / "bundles" / "manifest.json")["bundles"]
        == len({bundle for _, bundle, _ in members})
        > 1
    )


def test_bundle_export_raises_on_missing_file(spark, small, monkeypatch):
    original_unpack = bundles.unpack
    monkeypatch.setattr(
        bundles,
        "unpack",
        lambda df: original_unpack(df).where("object_key NOT LIKE '%.txt'"),
    )
    with pytest.raises(DeliveryError):
        storage.bucket_bundle_export(spark, small.path)


@pytest.mark.parametrize("bundle_format", ["zip", "tar", "tar.bz2"])
def test_multi_file_bundles_respect_size_limit(spark, made, out, bundle_format):
    rng = random.Random(1)
    sizes = (
        [100_000] * 20
        + [300_000, 130_000, 0]
        + [rng.randrange(5000) for _ in range(200)]
    )
    files = [
        make_object_row("reports", f"é{i}" * 40, rng.randbytes(size))
        for i, size in enumerate(sizes)
    ]
    made.add("stored_objects", files)
    index_df = storage.bucket_bundle_export(
        spark, made.path, str(out), bundle_format=bundle_format, bundle_bytes=250_000
    )
    file_counts = dict(index_df.groupBy("bundle").count().collect())
    assert sum(file_counts.values()) == len(files) and len(file_counts) < 35
    assert all(
        count == 1 or (out / "bundles" / name).stat().st_size <= 250_000
        for name, count in file_counts.items()
    )


def test_corrupt_gzip_file_does_not_affect_other_files(spark):
    # Synthetic archives, some intentionally corrupt.
    files = {
        "a.GZ": gzip.compress(b""),
        "twice.gz": gzip.compress(b"x") * 2,
        "empty.gz": b"",
        "absent.gz": None,
    }
    unpacked_df = bundles.unpack(
        frame(spark, "object_key string, body binary", *files.items())
    )
    expected = [
        ("a", b"", False),
        ("twice", b"xx", False),
        (None, None, True),
        (None, None, True),
    ]
    assert_rows(
        unpacked_df.selectExpr("object_key", "body", "error IS NOT NULL"), expected
    )


def test_each_delivery_replaces_archived_files_with_same_name(spark, made, out):
    object_key = "Täglich 1/_a%20b.csv"
    deliveries = [
        make_object_row(bucket, object_key, bucket)
        for bucket in ("remote", "reports", "stage")
    ]
    invalid_objects = [
        make_object_row("stage", key, "x")
        for key in ("a//b", "../up", "./here", "folder/", "")
    ]
    made.add(
        "stored_objects",
        [
            *deliveries,
            make_object_row("remote", "once"),
            make_object_row("stage", "unfetched", None),
            *invalid_objects,
        ],
    )
    expected = {
        f"feed/{object_key}": b"stage",
        f"archive/feed/{object_key}": b"reports",
        "archive/feed/once": b"",
    }
    listing_df = storage.landing_delivery_cycle(spark, made.path, str(out))
    assert_rows(
        listing_df,
        [
            (f"landing/{path}", len(body), sha256(body).hexdigest())
            for path, body in expected.items()
        ],
    )
    assert read_files(out / "landing") == expected and list(
        read_files(out / "_replaced").values()
    ) == [b"remote"]
    no_archive_df = storage.landing_delivery_cycle(
        spark, made.path, archive=False
    ).drop("sha256")
    assert_rows(
        no_archive_df, [(f"landing/feed/{object_key}", 5), ("landing/feed/once", 0)]
    )
