"""Tests for the publish, export and push tasks, using local folders and stubs in place of a broker and a service."""

import pytest

from loadwright import tasks
from loadwright.errors import ConfigurationError
from loadwright.sources import topics
from loadwright.sources.tables import stream_table
from tests.support import NOON, assert_rows, data_files

SQL_SOURCE = {
    "source_type": "sql",
    "location": "SELECT id, nullif(id, 1) * 1.5D AS amount FROM range(3)",
}


def test_publish_messages(spark, out):
    settings = {"source": SQL_SOURCE, "topic": "amounts", "key": "id"}
    with pytest.raises(ConfigurationError):
        tasks.publish_messages(spark, **settings)
    for attributes in (None, {"version": 2}):
        assert_rows(
            tasks.publish_messages(
                spark, attributes=attributes, outbox=str(out), **settings
            ),
            [(3,)],
        )
    message = ("amounts", b"1", b'{"id":1,"amount":null}')
    published_df = spark.read.parquet(str(out)).where("msg_key = binary('1')")
    assert_rows(published_df, [(*message, []), (*message, [("version", b"2")])])


def test_export_kafka_topics(spark, small, made, out, monkeypatch):
    monkeypatch.setattr(
        topics,
        "stream_kafka",
        lambda *_: stream_table(
            spark, made.path, "topic_messages", topics.MESSAGE_SCHEMA
        ),
    )
    for offset in (0, 4):
        made.add(
            "topic_messages",
            [{"topic": "t", "partition_id": 0, "msg_offset": offset, "msg_ts": NOON}],
        )
        registry_path = f"{small.path}/schema_registry.parquet"
        ledger_df = tasks.export_kafka_topics(
            spark, kafka={}, registry=registry_path, output=str(out), as_of=NOON
        )
        assert_rows(ledger_df, [("t", 0, offset + 1, "processed", NOON)])
    assert len(data_files(out / "files")) == 2


def test_push_rows(spark):
    def send(batch_no, batch):
        if "" in batch["amount"].to_pylist():
            raise ValueError("an amount is missing")

    report_df = tasks.push_rows(
        spark,
        source=SQL_SOURCE,
        key="id",
        sender=send,
        as_text=True,
        batch_size=2,
        attempts=1,
    )
    assert_rows(
        report_df.select("batch_no", "row_count", "success"),
        [(0, 2, False), (1, 1, True)],
    )
