"""Test catalog tables, SQL scripts, JDBC imports and the Kafka row schema."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from loadwright.errors import ConfigurationError, TableStateError
from loadwright.plans import streams
from loadwright.sources import catalog, topics
from loadwright.sources.sql_script import (
    run_script,
    split_statements,
    substitute_variables,
)
from loadwright.sources.tables import read_table_if_present
from tests.support import assert_rows, data_files, frame


@pytest.fixture
def table(spark, out):
    return f"{catalog.get_or_create_database(spark, str(out))}.example"


def test_existing_and_missing_table_handling(spark, table):
    df = frame(spark, "id int, name string", (1, "a"))
    with pytest.raises(TableStateError):
        catalog.bulk_load(df, table, create=False)
    assert (
        catalog.create_table(spark, table, df.schema)
        and catalog.bulk_load(df, table) == 1
    )
    with pytest.raises(TableStateError):
        catalog.create_table(spark, table, df.schema)
    assert (
        not catalog.create_table(spark, table, df.schema, "ignore")
        and spark.table(table).count() == 1
    )
    assert (
        catalog.create_table(spark, table, df.schema, "replace")
        and spark.table(table).count() == 0
    )
    assert catalog.drop_table(spark, table) and not catalog.drop_table(
        spark, table, "ignore"
    )
    with pytest.raises(TableStateError):
        catalog.drop_table(spark, table)


def test_load_modes(spark, table):
    df = frame(spark, "id int, name string", (1, "a"))
    catalog.bulk_load(df, table)
    catalog.bulk_load(frame(spark, "name string", ("b",)), table, "append")
    for mode in catalog.LOAD_MODES:
        assert catalog.bulk_load(df.limit(0), table, mode) == 0
    assert_rows(spark.table(table), [(1, "a"), (None, "b")])
    with pytest.raises(ConfigurationError, match="no columns"):
        catalog.bulk_load(frame(spark, "other int", (1,)), table)
    catalog.bulk_load(frame(spark, "name string, id int", ("c", 3)), table, "overwrite")
    assert_rows(spark.table(table), [(3, "c")])
    catalog.bulk_load(frame(spark, "other int", (4,)), table, "replace")
    assert_rows(spark.table(table), [(4,)])
    catalog.truncate_table(spark, table)
    assert spark.table(table).isEmpty()


def test_external_tables(spark, table, tmp_path):
    df = frame(spark, "id int, part string", (1, ""))
    location = f"{tmp_path}/it's here"
    partition_spec = {"part": "a/b=c+d'e"}
    df.select("id").write.csv(location, header=True)
    with pytest.raises(ConfigurationError, match="location"):
        catalog.create_external_table(spark, table, df.schema, "")
    catalog.create_external_table(
        spark, table, df.schema, f"{tmp_path}/root", ["part"], "csv", {"header": "true"}
    )
    with pytest.raises(ConfigurationError, match="location"):
        catalog.add_partitions(spark, table, [(partition_spec, "")])
    assert not catalog.partition_exists(spark, table, partition_spec)
    for partition_path in (location, f"{tmp_path}/elsewhere"):
        catalog.add_partitions(spark, table, [(partition_spec, partition_path)])
    assert catalog.partition_exists(spark, table, partition_spec)
    assert_rows(catalog.list_partitions(spark, table), [(partition_spec["part"],)])
    assert_rows(spark.table(table), [(1, partition_spec["part"])])
    assert_rows(
        catalog.table_columns(spark, table),
        [(1, "id", "int", True, False), (2, "part", "string", True, True)],
    )
    catalog.drop_table(spark, table)
    assert data_files(tmp_path / "it's here")


def test_semicolons_split_only_outside_quotes_and_comments():
    statements = [
        "SELECT ';', 'it''s;', 'a\\';', r'\\'",
        'SELECT ";" AS `a;b` -- isn\'t ; one',
        "/* ; */ SELECT 1",
    ]
    assert split_statements("\n;".join(statements) + ";; -- the end;") == statements


def test_variable_substitution_uses_longest_match_and_requires_identifiers():
    variables = {"table": "t", "table_name": "db.orders"}
    script = "$table_name $table_2 ${table}_name ${other:-x} '$.path' $unknown"
    assert (
        substitute_variables(script, variables)
        == "db.orders t_2 t_name x '$.path' $unknown"
    )
    for script, variables in (
        ("${missing}", {}),
        ("$table", {"table": "t; DROP TABLE u"}),
    ):
        with pytest.raises(ConfigurationError):
            substitute_variables(script, variables)


def test_parameters_are_bound_as_literals(spark):
    results = run_script(
        spark,
        "SELECT :a AS $name; SELECT :b + 1",
        {"name": "text"},
        {"a": "x';--${name}", "b": 1},
    )
    assert [result.first()[0] for result in results] == ["x';--${name}", 2]


@pytest.fixture(scope="module")
def database(spark, database_url):
    rows = [(i, i / 4, datetime(2024, 1, 1 + abs(i))) for i in range(-3, 20)] + [
        (None, None, None)
    ]
    frame(spark, "ID bigint, AMOUNT double, SEEN timestamp_ntz", *rows).write.jdbc(
        database_url, "numbers"
    )
    return database_url, rows


def test_messages_round_trip_through_kafka_connector_schema(spark):
    sent_df = topics.to_messages(
        spark.range(1), "t", col("id"), lit("as is"), {"a": lit(1), "b": lit(None)}
    )
    kafka_metadata = {
        "partition": lit(3),
        "offset": lit(2**40),
        "timestamp": timestamp_seconds(lit(60)),
    }
    received_df = topics.from_kafka(
        topics.to_kafka(sent_df).withColumns(kafka_metadata)
    )
    assert received_df.schema.toNullable() == frame(spark, topics.MESSAGE_SCHEMA).schema
    assert_rows(
        received_df,
        [("t", 3, 2**40, datetime(1970, 1, 1, 0, 1), b"0", b"as is", [("a", b"1")])],
    )


def test_offset_ranges_convert_to_kafka_read_options(spark):
    schema = "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
    ranges_df = frame(
        spark, schema, ("b", 0, 5, 5), ("a", 1, 2**40, 2**40 + 999), ("a", 0, 0, 9)
    )
    assert {
        name: json.loads(text) for name, text in topics.range_options(ranges_df).items()
    } == {
        "assign": {"a": [0, 1], "b": [0]},
        "startingOffsets": {"a": {"0": 0, "1": 2**40}, "b": {"0": 5}},
        "endingOffsets": {"a": {"0": 10, "1": 2**40 + 1000}, "b": {"0": 6}},
    }
    assert topics.read_kafka(spark, {}, ranges_df.limit(0)).isEmpty()


def test_jobs_support_batch_and_streaming_reads_from_catalog(spark, small, out):
    database = catalog.get_or_create_database(spark, str(out))
    for name in ("crm_contacts", "contact_loads"):
        catalog.bulk_load(
            read_table_if_present(spark, small.path, name), f"{database}.{name}"
        )
    assert read_table_if_present(spark, f"catalog:{database}", "absent") is None
    job = streams.stream_contact_upsert
    assert_rows(job(spark, f"catalog:{database}"), job(spark, small.path))
