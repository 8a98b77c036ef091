"""Tests for the feed jobs, using Python's CSV and JSON parsers as the reference."""

import csv
import io
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, repeat

from loadwright.operators.uploads import typed_json_records
from loadwright.plans import feeds
from loadwright.sources.versioned import VersionedTable
from tests.support import (
    NOON,
    as_text,
    assert_rows,
    read_json,
    settings,
    make_object_row,
    parse_strict_json,
)

HEADERS = ("id", "name", "value")
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

# Synthetic uploads, most of them intentionally malformed.
EDGE_CASE_FILES = {
    "quoting.csv": 'id,name,value\r\n1,"a, ""b""\r\nc",1.5\r\n\r\n2,"",-0.00\n3, padded ,"7"\n4,"""",-0.01',
    "moved.CSV": "note,value,name,id\n,1,x,007\nn,2.50,y,7\n",
    "numbers.csv": 'id,name,value\n 1,a,1\n1,a,1e3\n1,a,NaN\n1,a,1.\n-5,a,-2\n1234567890123456789,a,1\n"1\n",a,1\n',
    "ragged.csv": 'id,name,value\n1,a\n1,a,2,3\n,,\n""\n',
    "no_value.csv": "id,name\n1,a\n",
    "header_only.csv": "\n\nid,name,value\n",
    "empty.csv": "",
    "unfetched.csv": None,
    "bytes.csv": b"id,name,value\n9,caf\xe9 \xf0\x9f,3\n",
    "long.csv": 'id,name,value\n8,"' + 'ab""\n' * 20_000 + '",1\n',
    "other.csv.bak": "id,name,value\n1,a,1\n",
    "list.json": '[{"id": 1, "name": "a", "value": 2}, {"id": "1", "name": 5, "value": "2"}, 7, null, [1]]',
    "numbers.JSON": '[{"id": 1.0, "value": 1e2}, {"id": 9223372036854775808, "value": 0.1}, {"id": true, "ID": 3}]',
    "single.json": '\n{"id": -9223372036854775808,\n "name": ""}\n',
    "none.json": "[]",
    "cut.json": '[{"id": 1}, {"id"',
    "trailing.json": '{"id": 1}] x',
    "two.json": '{"id": 1}\n{"id": 2}',
    "scalar.json": '"[1]"',
    "null.json": "null",
    "unfetched.json": None,
}


@pytest.fixture
def uploads(made, sample):
    made.add("stored_objects", sample.objects("uploads"))
    made.add(
        "stored_objects",
        [
            make_object_row("uploads", key, body)
            for key, body in EDGE_CASE_FILES.items()
        ],
    )
    return made


def parse_csv_files(tables):
    for file in tables.objects("uploads"):
        if file["object_key"].lower().endswith(".csv"):
            reader = csv.reader(io.StringIO(as_text(file["body"]), newline=""))
            header, *records = [row for row in reader if row] or [[]]
            yield file, header, records


def test_csv_bulk_load(spark, uploads, out):
    expected = []
    for file, header, records in parse_csv_files(uploads):
        for record_no, fields in enumerate(records, 1):
            key, name, value = (
                dict(zip(header, fields)).get(column) or None for column in HEADERS
            )
            has_valid_types = re.fullmatch(
                "-?[0-9]{1,18}", key or "0"
            ) and re.fullmatch(DECIMAL_PATTERN, value or "0")
            if has_valid_types and len(fields) == len(header):
                expected.append(
                    (
                        file["object_key"],
                        record_no,
                        "loaded",
                        key and int(key),
                        name,
                        value and float(value),
                    )
                )
            else:
                expected.append(
                    (file["object_key"], record_no, "rejected", None, None, None)
                )
    assert_rows(feeds.csv_bulk_load(spark, uploads.path, str(out)), expected)

    loaded_rows = [row[3:] for row in expected if row[2] == "loaded"]
    report = read_json(out / "report.json")
    assert report["loaded_records"] == len(loaded_rows)
    assert spark.read.parquet(f"{out}/records/status=rejected").count() == len(
        expected
    ) - len(loaded_rows)
    feeds.csv_bulk_load(spark, uploads.path, str(out))
    assert_rows(spark.table(report["table"]), loaded_rows * 2)


def test_json_bulk_load(spark, uploads, out):
    expected = []
    for file in uploads.objects("uploads"):
        if not file["object_key"].lower().endswith(".json"):
            continue
        document = parse_strict_json(file["body"])
        if not isinstance(document, (list, dict)):
            expected.append((file["object_key"], 0, "rejected", None, None, None))
            continue
        for record_no, record in enumerate(
            document if isinstance(document, list) else [document], 1
        ):
            key, name, value = (
                record.get(field) if isinstance(record, dict) else None
                for field in HEADERS
            )
            key = key if type(key) is int and -(2**63) <= key < 2**63 else None
            value = float(value) if type(value) in (int, float) else None
            expected.append(
                (
                    file["object_key"],
                    record_no,
                    "loaded",
                    key,
                    name if isinstance(name, str) else None,
                    value,
                )
            )

    feeds.json_bulk_load(spark, uploads.path, str(out))
    assert_rows(feeds.json_bulk_load(spark, uploads.path, str(out)), expected)
    table_name = read_json(out / "report.json")["table"]
    assert_rows(
        spark.table(table_name), [row[3:] for row in expected if row[2] == "loaded"]
    )


def test_csv_to_text_documents(spark, uploads, out):
    expected = [
        (
            file["object_key"],
            record_no,
            dict(zip(header, fields)).get("id") or None,
            "\n".join(
                f"{name}: {field}" for name, field in zip(header, fields) if field
            ),
        )
        for file, header, records in parse_csv_files(uploads)
        for record_no, fields in enumerate(records, 1)
        if len(fields) == len(header)
    ]
    assert_rows(feeds.csv_to_text_documents(spark, uploads.path, str(out)), expected)
    assert (out / "stage" / "run_dt=20240701-0000").is_dir()


def test_csv_upload_validation(spark, uploads):
    expected = []
    for file, header, records in parse_csv_files(uploads):
        well_formed = [
            dict(zip(header, fields))
            for fields in records
            if len(fields) == len(header)
        ]
        malformed_count = len(records) - len(well_formed)
        null_count = sum(
            record.get(name) == "" for record in well_formed for name in HEADERS
        )
        amounts = [
            record["value"]
            for record in well_formed
            if re.fullmatch(DECIMAL_PATTERN, record.get("value", ""))
        ]
        negative_count = (
            sum(float(amount) < 0 for amount in amounts) if "value" in header else None
        )
        passed = bool(records) and (malformed_count, null_count, negative_count) == (
            0,
            0,
            0,
        )
        expected.append(
            (
                file["object_key"],
                len(records),
                malformed_count,
                null_count,
                negative_count,
                passed,
            )
        )
    assert_rows(feeds.csv_upload_validation(spark, uploads.path), expected)


def reference_merge(tables):
    rows_by_id, rejected_files = {}, set()
    for file, header, records in sorted(
        parse_csv_files(tables), key=lambda f: (f[0]["modified_at"], f[0]["object_key"])
    ):
        rows = [dict(zip(header, fields)) for fields in records]
        if not set(HEADERS) <= set(header) or any(
            len(fields) != len(header) for fields in records
        ):
            rejected_files.add(file["object_key"])
        elif not all(
            re.fullmatch(r"[0-9]{1,18} [0-9]+(\.[0-9]+)?", f"{r['id']} {r['value']}")
            and r["name"]
            for r in rows
        ):
            rejected_files.add(file["object_key"])
        else:
            for row in rows:
                key = int(row["id"])
                version_count = rows_by_id[key][-1] + 1 if key in rows_by_id else 1
                rows_by_id[key] = (
                    key,
                    row["name"],
                    float(row["value"]),
                    file["object_key"],
                    version_count,
                )
    return rows_by_id.values(), rejected_files


def test_validated_feed_merge(spark, uploads, out):
    expected, rejected_files = reference_merge(uploads)
    assert_rows(feeds.validated_feed_merge(spark, uploads.path, str(out)), expected)
    rejected_df = (
        VersionedTable(spark, f"{out}/files").read().where("reason IS NOT NULL")
    )
    reasons = dict(rejected_df.select("object_key", "reason").collect())
    assert set(reasons) == rejected_files
    assert (reasons["no_value.csv"], reasons["numbers.csv"]) == (
        "no value column",
        "bad id, bad value",
    )


def test_feed_merge_is_idempotent_with_interruptions_and_late_files(
    spark, made, out, monkeypatch
):
    made.add(
        "stored_objects",
        [make_object_row("uploads", "b.csv", "id,name,value\n1,current,1\n")],
    )
    feeds.validated_feed_merge(spark, made.path, str(out))
    late_file = make_object_row(
        "uploads",
        "z.csv",
        "id,name,value\n1,stale,2\n2,new,3\n",
        modified_at=NOON - timedelta(days=1),
    )
    made.add("stored_objects", [late_file])

    def interrupt_upsert(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", interrupt_upsert)
        feeds.validated_feed_merge(spark, made.path, str(out))
    for _ in range(2):
        merged_df = feeds.validated_feed_merge(spark, made.path, str(out))
        assert_rows(
            merged_df, [(1, "current", 1.0, "b.csv", 2), (2, "new", 3.0, "z.csv", 1)]
        )


def test_json_load_accepts_duplicate_keys_regardless_of_session_config(spark, made):
    made.add(
        "stored_objects",
        [make_object_row("uploads", "twice.json", '[{"id": 1, "id": 2}]')],
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert_rows(
            feeds.json_bulk_load(spark, made.path).select("status", "id"),
            [("loaded", 2)],
        )
        assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_large_valid_json_files_are_loaded(spark):
    def build_json_array(record_count, name_length, suffix):
        record = concat(
            lit('{"id": 1, "name": "'),
            repeat(lit("x"), col("id") + name_length),
            lit('"},'),
        )
        return concat(lit("["), repeat(record, record_count), lit(suffix)).cast(
            "binary"
        )

    file_specs = {
        "many.json": (135_000, 1000, "{}]"),
        "long.json": (1, 21_000_000, "{}]"),
        "cut.json": (1000, 1000, "{"),
    }
    expected = [
        ("loaded", 135_001, 135_000_000),
        ("loaded", 2, 21_000_000),
        ("rejected", 1, None),
    ]
    for (key, spec), expected_row in zip(file_specs.items(), expected):
        single_row_df = spark.range(1, numPartitions=1).select(col("id").cast("int"))
        file_df = single_row_df.select(
            lit(key).alias("object_key"), build_json_array(*spec).alias("body")
        )
        records_df = typed_json_records(file_df, "id bigint, name string")
        assert_rows(
            records_df.groupBy("status").agg(count("*"), F.sum(length("name"))),
            [expected_row],
        )
