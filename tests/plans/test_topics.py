"""Test the topic jobs against a reference implementation that decodes one message at a time."""

import bz2
import json
import re
from datetime import datetime, timedelta
from functools import partial

import pytest

from loadwright.errors import CheckFailed
from loadwright.plans import get_all_jobs, topics
from loadwright.sources.topics import OffsetLedger
from tests.formats import avro_long, avro_string, framed, read_flat_record
from tests.support import (
    NOON,
    as_text,
    assert_equals_sql,
    assert_rows,
    data_files,
    read_json,
)

CHANGE_PAYLOAD = (
    avro_string("PN-0000000001") + avro_string("A|B\\n\r\n\x01é") + avro_long(-(2**63))
)
QUOTE_PAYLOAD = avro_string("Q1") + avro_long(12)
FIELDS = ("policy_number", "status", "premium_cents", "territory", "renewed", "remark")


def message(offset, value=b"text", topic="policy.changes", partition=900, **headers):
    header_rows = [
        {"header_key": key, "header_value": header_value}
        for key, header_value in headers.items()
    ]
    position = {"topic": topic, "partition_id": partition, "msg_offset": offset}
    return {
        **position,
        "msg_ts": NOON,
        "msg_value": value,
        "headers": [None, {"header_key": None}, *header_rows],
    }


# Synthetic messages, intentionally malformed.
EDGE_CASE_MESSAGES = [
    message(0, framed(101, CHANGE_PAYLOAD + b"surplus")),
    message(1, framed(101, CHANGE_PAYLOAD[:-1])),
    message(2, framed(102, CHANGE_PAYLOAD + avro_long(2))),
    message(3, framed(258, b"\x02" + CHANGE_PAYLOAD + b"\0\0")),
    message(4, framed(101, avro_string(b"\xff") + avro_string("") + avro_long(1))),
    message(5, framed(101, avro_long(-1) + CHANGE_PAYLOAD)),
    message(6, framed(2**32 - 1, CHANGE_PAYLOAD)),
    message(7, framed(300, b"{}")),
    message(63, b"\0\0\0\0"),
    message(64, b""),
    message(65, None),
    message(66, None, schema_id=b"0"),
    message(67, QUOTE_PAYLOAD, schema_id=b"7\n", SCHEMA_ID=b"00"),
    message(68, QUOTE_PAYLOAD, schema_id=b"9" * 19),
    message(2**40, b"caf\xc3 | \xf0\x9f\x9a\x9a\tend\n"),
    message(0, topic="odd topic/%41=", partition=0),
]


@pytest.fixture
def broker(made, sample):
    for name in (
        "topic_messages",
        "schema_registry",
        "offset_ledger",
        "policy_history",
    ):
        made.add(name, sample.rows(name))
    made.add("topic_messages", EDGE_CASE_MESSAGES * 2)
    return made


def distinct_messages(tables):
    return {
        (row["topic"], row["partition_id"], row["msg_offset"]): row
        for row in tables.rows("topic_messages")
    }


def avro_schemas(tables):
    return {
        row["schema_id"]: row["schema_text"]
        for row in tables.rows("schema_registry")
        if row["schema_type"] == "AVRO"
    }


def parse_schema_id(value):
    return (
        int.from_bytes(value[1:5], "big")
        if value and len(value) >= 5 and value[0] == 0
        else None
    )


def decoded_changes(tables):
    schemas = avro_schemas(tables)
    for (topic, _, _), row in distinct_messages(tables).items():
        if topic == "policy.changes":
            value = row["msg_value"]
            schema_id = parse_schema_id(row["msg_value"])
            record = (
                read_flat_record(value[5:], schemas[schema_id])
                if schema_id in schemas
                else None
            )
            failures = {
                "tombstone": value is None,
                "unframed": schema_id is None,
                "unknown_schema": schema_id not in schemas,
                "corrupt": record is None,
            }
            yield row, schema_id, next(
                (name for name, failed in failures.items() if failed), "decoded"
            ), record or {}


def expected_export_lines(tables):
    schemas = avro_schemas(tables)
    ledger = tables.rows("offset_ledger") if "offset_ledger" in tables.names() else []
    start_offsets = {
        (row["topic"], row["partition_id"]): row["next_offset"] for row in ledger
    }
    for (topic, partition, offset), row in distinct_messages(tables).items():
        if offset < start_offsets.get((topic, partition), 0):
            continue
        value = row["msg_value"]
        header_schema_ids = [
            int(header["header_value"])
            for header in filter(None, row["headers"] or [])
            if (header["header_key"] or "").lower() in ("schema-id", "schema_id")
            and (header["header_value"] or b"").isdigit()
        ]
        schema_id, payload = (
            (next(iter(header_schema_ids), None), value)
            if parse_schema_id(value) is None
            else (parse_schema_id(value), value[5:])
        )
        if schema_id is None:
            epoch_ms = (row["msg_ts"] - datetime(1970, 1, 1)) // timedelta(
                milliseconds=1
            )
            kind, fields = "raw", [
                offset,
                epoch_ms,
                *(v if v is None else as_text(v) for v in (row["msg_key"], value)),
            ]
        elif schema_id in schemas and (
            decoded := read_flat_record(payload, schemas[schema_id])
        ):
            kind, fields = "avro", [*decoded.values(), schema_id]
        else:
            kind, fields = "failed", [
                "DESERIALIZATION_FAILED",
                offset,
                None if value is None else value.hex(),
            ]
        sanitized_fields = [
            "NULL" if field is None else re.sub(r"[^ -~\t\n\r]", "", str(field))
            for field in fields
        ]
        yield topic, partition, offset, kind, "|".join(
            text.replace("|", "¦") for text in sanitized_fields
        )


def test_topic_avro_to_table(spark, broker, out):
    changes = list(decoded_changes(broker))
    expected = [
        (
            row["partition_id"],
            row["msg_offset"],
            schema_id,
            outcome,
            *map(record.get, FIELDS),
        )
        for row, schema_id, outcome, record in changes
    ]
    assert_rows(topics.topic_avro_to_table(spark, broker.path, str(out)), expected)
    corrupt_df = spark.read.parquet(f"{out}/messages/outcome=corrupt").select(
        "msg_value"
    )
    assert_rows(
        corrupt_df,
        [(row["msg_value"],) for row, _, outcome, _ in changes if outcome == "corrupt"],
    )


def test_topic_policy_merge(spark, broker):
    valid_changes = [
        (row, record)
        for row, _, _, record in decoded_changes(broker)
        if None not in map(record.get, FIELDS[:3])
    ]
    valid_changes.sort(
        key=lambda change: [
            change[0][name] for name in ("msg_ts", "partition_id", "msg_offset")
        ]
    )
    latest_changes = {
        record["policy_number"]: (row["msg_ts"], record)
        for row, record in valid_changes
    }
    expected = []
    for policy in broker.rows("policy_history"):
        change_ts, change = latest_changes.get(
            policy["policy_number"], (datetime.min, None)
        )
        premium = policy["gross_written_premium"]
        if change_ts > (policy["updated_date"] or policy["created_date"]):
            state = change["status"], change["premium_cents"], True
        else:
            state = (
                policy["policy_status"],
                None if premium is None else int(premium * 100),
                False,
            )
        expected.append((policy["policy_id"], policy["policy_number"], *state))
    assert_rows(topics.topic_policy_merge(spark, broker.path), expected)


def test_topic_export_to_files(spark, broker, out):
    assert_rows(
        topics.topic_export_to_files(spark, broker.path, str(out)),
        expected_export_lines(broker),
    )
    for file in data_files(out / "files"):
        header, *lines = bz2.decompress(file.read_bytes()).decode().splitlines()
        offsets = [int(line.split("|")[0]) for line in lines]
        assert offsets == sorted(offsets)
        assert header.startswith("HEADER|")
        assert header.endswith(
            f"|{offsets[0]}|{offsets[-1]}|2024-07-01T00:00:00|{offsets[-1] - offsets[0] + 1}"
        )


@pytest.mark.parametrize(
    "name", [name for name in topics.__all__ if get_all_jobs(getattr(topics, name))]
)
def test_edge_case_messages_match_reference_sql(spark, made, name):
    made.copy("schema_registry", "offset_ledger")
    made.add("topic_messages", EDGE_CASE_MESSAGES * 2)
    job = getattr(topics, name)
    assert_equals_sql(job(spark, made.path), made, get_all_jobs(job))


@pytest.fixture
def scattered(made):
    """Write offsets 0 to 5 across three files, out of order and with duplicates, without an offset ledger."""
    made.copy("schema_registry")
    for offsets in ([4, 5, 0], [1, 4, 4], [0, 2, 3, 5]):
        made.add("topic_messages", map(message, offsets))
    return made


def next_offsets(spark, output_dir):
    return [
        row.next_offset
        for row in OffsetLedger(spark, f"{output_dir}/ledger").positions().collect()
    ]


def test_export_with_offset_limit_and_small_batches(spark, scattered, out):
    first_run_df = topics.topic_export_to_files(
        spark, scattered.path, str(out), max_offsets=4, files_per_batch=1
    )
    assert sorted(row.msg_offset for row in first_run_df.collect()) == [0, 1, 2, 3]
    assert next_offsets(spark, out) == [4]
    for _ in range(2):
        exported_df = topics.topic_export_to_files(
            spark, scattered.path, str(out), max_offsets=4
        )
        assert_rows(exported_df, expected_export_lines(scattered))
    assert next_offsets(spark, out) == [6]


def test_export_interrupted_before_offset_commit_writes_no_duplicates(
    spark, scattered, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OffsetLedger, "save", raise_interrupted)
        topics.topic_export_to_files(spark, scattered.path, str(out))
    assert next_offsets(spark, out) == []
    scattered.add("topic_messages", map(message, [5, 6]))
    topics.topic_export_to_files(spark, scattered.path, str(out))
    assert_rows(
        topics.topic_export_to_files(spark, scattered.path, str(out)),
        expected_export_lines(scattered),
    )


def test_incremental_export_reads_only_new_files(spark, scattered, out):
    topics.topic_export_to_files(spark, scattered.path, str(out))
    processed_files = list((scattered.folder / "topic_messages.parquet").iterdir())
    scattered.add(
        "topic_messages",
        [message(5), message(7), message(3, topic="no folder name: \0" + "x" * 300)],
    )
    expected = list(expected_export_lines(scattered))
    for file in processed_files:
        # Corrupt the file so that any attempt to reread it fails.
        file.write_bytes(b"not Parquet")
    assert_rows(topics.topic_export_to_files(spark, scattered.path, str(out)), expected)
    assert sorted(next_offsets(spark, out)) == [4, 8]


@pytest.mark.parametrize(
    ("first_limit", "second_limit", "position"), [(None, 2, 6), (2, None, 2)]
)
def test_interrupted_export_resumes_with_original_offset_limit(
    spark, scattered, out, monkeypatch, first_limit, second_limit, position
):
    export = partial(topics.topic_export_to_files, spark, scattered.path, str(out))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OffsetLedger, "save", lambda *_: 1 / 0)
        export(max_offsets=first_limit)
    assert export(max_offsets=second_limit).count() == position
    assert next_offsets(spark, out) == [position]
    assert_rows(export(), expected_export_lines(scattered))


def test_bounded_runs_start_at_offset_zero_and_commit_only_after_reading(
    spark, scattered, out
):
    runs = [
        topics.topic_bounded_run(
            spark, scattered.path, str(out), max_offsets=4
        ).first()[2:]
        for _ in range(3)
    ]
    assert runs == [
        (0, 3, 4, 4, "processed", True),
        (4, 5, 2, 6, "processed", False),
        (None, None, 0, 6, "processed", False),
    ]
    assert OffsetLedger(spark, f"{out}/ledger").next_run() == 3
    written_df = spark.read.parquet(f"{out}/messages").select("run", "msg_offset")
    assert_rows(written_df, [(1, 0), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5)])


def test_rerun_after_catch_up_returns_no_rows(spark, scattered, out):
    assert (
        topics.topic_catch_up_runs(
            spark, scattered.path, str(out), max_offsets=2
        ).count()
        == 3
    )
    assert_rows(
        spark.read.parquet(f"{out}/messages").select("msg_offset"),
        [(offset,) for offset in range(6)],
    )
    assert next_offsets(spark, out) == [6]
    assert topics.topic_catch_up_runs(
        spark, scattered.path, str(out), max_offsets=2
    ).isEmpty()


def test_mixed_schemas_raise_when_disallowed(spark, small):
    with pytest.raises(CheckFailed, match="mixes schemas"):
        topics.topic_schema_distribution(spark, small.path, allow_multiple=False)


def test_message_publish(spark, sample, out):
    published = {
        row.msg_key: row
        for row in topics.message_publish(spark, sample.path, str(out)).collect()
    }
    policies = sample.rows("policy_history")
    assert (
        read_json(out / "report.json")["published"] == len(published) == len(policies)
    )
    for policy in policies:
        row, territory = (
            published[str(policy["policy_id"])],
            policy["coverage_territory"],
        )
        fields = {
            name: policy[name]
            for name in (
                "policy_number",
                "company_name",
                "policy_status",
                "policy_end_date",
            )
        }
        assert row.topic == "policy.events" and "\n" not in row.msg_value
        assert json.loads(row.msg_value) == {
            name: value and str(value) for name, value in fields.items()
        }
        assert {name: row[name] for name in fields} == fields
        assert row.headers == [
            "source=policy_history",
            *([] if territory is None else [f"territory={territory}"]),
        ]


def test_schema_distribution_per_partition(spark, made):
    schema_ids = {(0, 0): 101, (0, 1): 102, (0, 2): 102, (1, 0): 101}
    made.add(
        "topic_messages",
        [
            message(offset, framed(schema_id, b""), partition=part)
            for (part, offset), schema_id in schema_ids.items()
        ],
    )
    distribution_df = topics.topic_schema_distribution(
        spark, made.path, per_partition=True
    )
    actual_df = distribution_df.select(
        "partition_id", "schema_id", "dominant", "multiple_schemas"
    )
    assert_rows(
        actual_df, [(0, 101, False, True), (0, 102, True, True), (1, 101, True, False)]
    )
