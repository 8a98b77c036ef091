"""Tests for the tasks that validate, load and publish rows from a configured source."""

from datetime import date

import pytest

from loadwright import tasks
from loadwright.errors import CheckFailed, ConfigurationError
from loadwright.sources.catalog import get_or_create_database
from loadwright.sources.datasets import read_configured_source, write_dataset
from tests.support import NOON, assert_rows, frame, write_files

# Synthetic person records.
PEOPLE_CSV = b"id,name,boss,joined\n1,Ann Lee,,2024-01-01\n2,Bo Tan,1,2024-02-01\n3,,9,2024-03-01\n"


@pytest.fixture
def people(tmp_path):
    return write_files(tmp_path, {"people.csv": PEOPLE_CSV}) + "/people.csv"


def parquet(path):
    return {"source_type": "parquet", "location": str(path)}


def test_validate(spark, people):
    rules = [
        {"name": "named", "type": "not_null", "columns": ["name"]},
        {"name": "ids", "type": "unique", "columns": ["id"]},
        {
            "name": "bosses",
            "type": "referential",
            "column": "boss",
            "parent": "staff",
            "parent_column": "id",
        },
    ]
    settings = {"source": people, "rules": rules, "parents": {"staff": people}}
    results_df = tasks.validate(spark, threshold=0.3, **settings)
    assert_rows(
        results_df.select("rule_name", "violations"),
        [("named", 1), ("ids", 0), ("bosses", 1)],
    )
    with pytest.raises(CheckFailed, match="bosses, named"):
        tasks.validate(spark, **settings)


def test_profile(spark, people):
    stats = {
        row.column_name: row for row in tasks.profile(spark, source=people).collect()
    }
    assert (
        stats["boss"].null_count,
        stats["boss"].numeric.median_value,
        stats["boss"].text,
    ) == (1, 5.0, None)
    assert stats["name"].text.top_values == ["Ann Lee", "Bo Tan"]
    assert stats["joined"].datetime.range_days == 60
    assert tasks.profile(spark, source=people, columns=["name"]).columns[-2:] == [
        "true_share",
        "text",
    ]


def test_column_and_condition_checks(spark, people):
    required_columns = [{"name": "id", "kind": "integer", "nullable": False}]
    assert (
        tasks.check_columns(spark, source=people, required=required_columns)
        .first()
        .issue
        is None
    )
    with pytest.raises(CheckFailed, match="name: nulls"):
        tasks.check_columns(
            spark,
            source=people,
            required=[{"name": "name", "kind": "varchar", "nullable": False}],
        )
    assert (
        tasks.check_conditions(
            spark, source=people, expectations={"some": ["count(*)", "equals", 3]}
        )
        .first()
        .passed
    )
    with pytest.raises(CheckFailed, match="many failed at 3"):
        tasks.check_conditions(
            spark, source=people, expectations={"many": ["count(*)", "greater_than", 3]}
        )


def test_jdbc_load_and_import_round_trip(spark, people, database_url, out):
    connection = {"url": database_url}
    jdbc_source = {
        "source_type": "jdbc",
        "location": "people",
        "connection": connection,
    }
    for mode, expected_count in (
        ("append", 3),
        ("append", 6),
        ("overwrite", 3),
        ("replace", 3),
    ):
        assert_rows(
            tasks.load_table(
                spark, source=people, table="people", mode=mode, connection=connection
            ),
            [(3,)],
        )
        assert read_configured_source(spark, jdbc_source).count() == expected_count
    empty_source = {"source_type": "sql", "location": "SELECT 1 AS id WHERE false"}
    assert_rows(
        tasks.load_table(
            spark,
            source=empty_source,
            table="people",
            mode="replace",
            connection=connection,
        ),
        [(0,)],
    )

    imported_df = tasks.import_database(
        spark,
        connection=connection,
        query="SELECT * FROM people",
        split_by='"id"',
        landing=str(out),
        as_of=NOON,
    )
    assert_rows(imported_df, read_configured_source(spark, people))
    assert (out / "run_dt=20240630-1200").is_dir()


def test_catalog_tasks(spark, people, tmp_path, out):
    database = get_or_create_database(spark, str(out))
    location = f"{tmp_path}/days"
    tasks.load_table(spark, source=people, table=f"{database}.people")
    for day in ("01", "02"):
        write_dataset(frame(spark, "id int", (int(day),)), f"{location}/day={day}")
        partitions_df = tasks.register_partitions(
            spark,
            table=f"{database}.days",
            schema="id int, day string",
            location=location,
            partition_column="day",
        )
    assert_rows(partitions_df, [("01",), ("02",)])
    script = "SELECT name FROM $db.people JOIN $db.days USING (id) WHERE day = :day"
    assert_rows(
        tasks.run_sql(
            spark, script=script, variables={"db": database}, parameters={"day": "02"}
        ),
        [("Bo Tan",)],
    )


def test_export_and_delta(spark, people, out):
    selection = {
        "conditions": [{"field": "id", "operator": "greater_than", "value": 1}]
    }
    assert_rows(
        tasks.export(spark, source=people, target=f"{out}/later", selection=selection),
        [(2,)],
    )
    counts = tasks.write_key_delta(
        spark,
        current=parquet(out / "later"),
        previous=people,
        keys=["id"],
        target=str(out),
    )
    assert_rows(counts, [(0, 1)])
    removed_df = read_configured_source(
        spark, {"source_type": "csv", "location": f"{out}/remove"}
    )
    assert_rows(removed_df, [(1, "Ann Lee", None, date(2024, 1, 1))])


def test_rows_to_text(spark, people, out):
    settings = {
        "source": people,
        "stage": str(out),
        "key": "id",
        "metadata": {"manager": "boss"},
    }
    labelled_df = tasks.rows_to_text(spark, **settings).where("doc_id = '3'")
    assert_rows(labelled_df, [("3", "id: 3\nboss: 9\njoined: 2024-03-01", 9)])
    rendered_df = tasks.rows_to_text(
        spark, template="{name} since {joined:%B %Y}", **settings
    ).where("doc_id = '2'")
    assert_rows(rendered_df, [("2", "Bo Tan since February 2024", 1)])


@pytest.mark.parametrize("method", ["token", "format", "mask"])
def test_protect_columns(spark, people, out, method):
    tasks.protect_columns(
        spark, source=people, target=f"{out}/protected", columns=["name"], method=method
    )
    assert {row.name for row in spark.read.parquet(f"{out}/protected").collect()} & {
        "Ann Lee",
        "Bo Tan",
    } == set()
    settings = {
        "source": parquet(out / "protected"),
        "target": f"{out}/restored",
        "columns": ["name"],
        "method": method,
    }
    if method == "mask":
        with pytest.raises(ConfigurationError):
            tasks.protect_columns(spark, reverse=True, **settings)
    else:
        tasks.protect_columns(spark, reverse=True, **settings)
        assert_rows(
            spark.read.parquet(f"{out}/restored"), read_configured_source(spark, people)
        )


def test_publish_extract(spark, tmp_path, out):
    small_path = f"{tmp_path}/small"
    large_path = f"{tmp_path}/large"
    write_dataset(spark.range(3, numPartitions=1), small_path)
    write_dataset(spark.range(50_000), large_path)
    assert_rows(
        tasks.publish_extract(spark, inputs=[small_path], target=str(out)),
        [(small_path, True)],
    )
    upsert_settings = {"mode": "upsert", "keys": ["id"], "max_file_bytes": 10_000}
    delivery_df = tasks.publish_extract(
        spark, inputs=[small_path, large_path], target=str(out), **upsert_settings
    )
    assert_rows(delivery_df, [(small_path, True), (large_path, False)])
