"""Streams give the same rows however they are cut into batches, and wherever they are stopped."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from loadwright.plans import get_all_jobs, streams, topics
from loadwright.sources.tables import stream_table
from loadwright.streaming import (
    batches,
    fanout,
    quality,
    queues,
    readiness,
    topic_export,
    upserts,
)
from loadwright.streaming.files import load_new_files
from tests.support import NOON, assert_equals_sql, assert_rows, parse_strict_json

# Each job with the module that runs its stream and the table that it streams.
STREAMS = [
    (streams.stream_audit_fanout, fanout, "audit_events"),
    (streams.stream_contact_upsert, upserts, "contact_loads"),
    (streams.stream_feed_readiness, readiness, "stored_objects"),
    (streams.stream_message_processing, queues, "topic_messages"),
    (streams.stream_quality_monitor, quality, "contact_loads"),
    (topics.topic_export_to_files, topic_export, "topic_messages"),
]


@pytest.mark.parametrize(
    ("job", "module", "table"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_shuffled_batches_and_a_repeated_batch_change_nothing(
    spark, small, made, out, monkeypatch, job, module, table
):
    rows = small.rows(table)
    random.Random(6).shuffle(rows)
    made.copy("crm_contacts", "schema_registry", "offset_ledger")
    for part in range(3):
        made.add(table, rows[part::3])

    def stop_after_the_second_batch(stream, folder, handle, **options):
        def handle_then_stop(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped for the test")

        batches.run_available(stream, folder, handle_then_stop, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(module, "run_available", stop_after_the_second_batch)
        job(spark, made.path, str(out), files_per_batch=1)

    in_one_batch = job(spark, small.path).collect()
    for _ in range(2):
        assert_rows(job(spark, made.path, str(out), files_per_batch=1), in_one_batch)


def test_stream_message_processing(spark, sample, made):
    # Made-up work items, damaged on purpose.
    counts = [
        "0",
        "-1",
        "1.0",
        '"1"',
        "true",
        str(2**63 - 1),
        str(2**63),
        "NaN",
        "1} x",
    ]
    values = [
        None,
        b"",
        b"[]",
        b'{"event_type": "\xff", "record_count": 1}',
        b'{"event_type": 1, "record_count": 1}',
    ]
    values += [
        f'{{"event_type": "", "record_count": {count}}}'.encode() for count in counts
    ]
    place = {"topic": "work.queue", "partition_id": 900, "msg_ts": NOON}
    made.add("topic_messages", sample.rows("topic_messages"))
    made.add(
        "topic_messages",
        [
            {**place, "msg_offset": n, "msg_value": value}
            for n, value in enumerate(values)
        ]
        * 2,
    )

    expected = {}
    for row in made.rows("topic_messages"):
        if row["topic"] == "work.queue":
            value = row["msg_value"]
            is_utf8 = (value or b"").decode(errors="ignore").encode() == value
            item = parse_strict_json(value) if is_utf8 else None
            kind, count = (
                (item.get("event_type"), item.get("record_count"))
                if isinstance(item, dict)
                else (None, None)
            )
            ok = isinstance(kind, str) and type(count) is int and 0 <= count < 2**63
            result = (
                (True, kind, count, None, False)
                if ok
                else (False, None, None, value, True)
            )
            expected[row["partition_id"], row["msg_offset"]] = result
    results = streams.stream_message_processing(spark, made.path).collect()
    assert_rows(
        [(*row[:-1], bool(row.error)) for row in results],
        [(*key, *rest) for key, rest in expected.items()],
    )


def change(sequence, operation, contact=1, **columns):
    return {
        "load_seq": sequence,
        "load_op": operation,
        "contact_id": contact,
        "email": "e",
        "received_at": NOON,
        **columns,
    }


def test_a_late_upsert_does_not_undo_a_delete(spark, made, out):
    made.add("crm_contacts", [{"contact_id": 1}])
    arrivals = [
        [change(5, "delete"), change(6, "merge")],
        [change(4, "upsert"), change(7, "insert", None)],
        [change(8, "UPDATE")],
    ]
    tables = []
    for records in arrivals:
        made.add("contact_loads", records)
        tables.append(
            [
                row.last_seq
                for row in streams.stream_contact_upsert(
                    spark, made.path, str(out)
                ).collect()
            ]
        )
    assert tables == [[], [], [8]]
    set_aside = spark.read.parquet(f"{out}/set_aside").select("load_seq", "defect")
    assert_rows(set_aside, [(6, "bad_operation"), (7, "missing_id")])


def test_a_poor_batch_can_stop_the_quality_stream(spark, made, out):
    job = streams.stream_quality_monitor
    made.add(
        "contact_loads",
        [
            change(1, "insert"),
            change(2, "insert", received_at=NOON - timedelta(days=3)),
        ],
    )
    assert (
        job(spark, made.path, str(out), stop_below_threshold=True)
        .where("NOT day_passed")
        .isEmpty()
    )
    made.add("contact_loads", [change(1, "insert")])
    with pytest.raises(StreamingQueryException, match="batch 1 passed 75%"):
        job(spark, made.path, str(out), stop_below_threshold=True)
    assert (
        spark.read.parquet(f"{out}/results/batch_id=1")
        .where("NOT passed")
        .first()
        .rule_name
        == "seq_unique"
    )
    assert_equals_sql(job(spark, made.path, str(out)), made, get_all_jobs(job))


def test_a_batch_that_no_destination_takes_is_sent_again(spark, small, out):
    events = stream_table(spark, small.path, "audit_events", "event_type string")
    with pytest.raises(StreamingQueryException, match="no destination took batch 0"):
        fanout.fan_out(
            events, {"only": streams.continuous.unreachable_destination}, str(out)
        )
    repaired = fanout.FolderDestination(spark, f"{out}/only", events.schema, "json")
    assert fanout.fan_out(events, {"only": repaired}, str(out)).isEmpty()
    assert repaired.read().count() == len(small.rows("audit_events"))


def test_each_file_is_loaded_once_even_if_a_run_fails(spark, tmp_path, out):
    watched = f"{tmp_path}/watched"

    def load(label):
        return load_new_files(
            spark,
            watched,
            "id bigint",
            str(out),
            lambda rows: rows.withColumn("run", label),
        )

    spark.range(2).write.parquet(watched)
    load(lit("first"))
    spark.range(2, 4).write.parquet(watched, mode="append")
    with pytest.raises(StreamingQueryException):
        load(
            when(col("id") == 3, raise_error("stopped for the test")).otherwise(
                "failed"
            )
        )
    load(lit("second"))
    assert_rows(
        load(lit("third")), [(0, "first"), (1, "first"), (2, "second"), (3, "second")]
    )
