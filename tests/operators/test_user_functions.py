"""Test user-supplied functions: registered transforms, routes and executor-side callbacks."""

from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from loadwright.errors import CheckFailed, ConfigurationError
from loadwright.operators.callbacks import (
    Quantile,
    for_each_item,
    process_each,
    push_batches,
)
from loadwright.operators.frames import drop_null_records, extract_fields
from loadwright.operators.routing import Route, branches
from loadwright.operators.transforms import TransformRegistry, transform_if
from tests.support import assert_rows, frame, settings


def test_registry_rejects_duplicate_and_unknown_names(spark):
    registry = TransformRegistry()
    registry.register("b", "rows", "Keeps one row.")(lambda df: df.limit(1))
    registry.register("a")(lambda df: df)
    with pytest.raises(ConfigurationError, match="already registered"):
        registry.register("a")(lambda df: df)
    registry.register("a", "rows", override=True)(lambda df: df.limit(2))
    assert [entry.name for entry in registry.catalog("rows")] == ["a", "b"]
    assert (
        registry.get("loadwright.operators.frames.drop_null_records")
        is drop_null_records
    )
    for name in ("c", "loadwright.nothing"):
        with pytest.raises(ConfigurationError):
            registry.run_chain(
                spark.range(3), [{"name": "a"}, {"name": name, "when": "false"}]
            )
    assert [
        transform_if(spark.range(n), "count(*) > 2", registry.get("b")).count()
        for n in (2, 3)
    ] == [2, 1]


def test_matching_route_without_branches_overrides_default(spark):
    routes = [
        Route("drop", {"sql": "id = 0"}, []),
        Route("low", {"sql": "id < 2"}, ["z", "a", "z"]),
    ]
    routed_df = spark.range(3).select(
        [branches(routes, mode, ["rest"]) for mode in ("single", "multiple", "all")]
    )
    assert [list(row) for row in routed_df.collect()] == [
        [[], ["a", "z"], ["z", "a", "z"]],
        [["z", "a", "z"], ["a", "z"], ["z", "a", "z"]],
        [["rest"]] * 3,
    ]


def test_extract_fields_repairs_invalid_utf8(spark):
    malformed_df = frame(spark, "note binary", (b"ab\xffcd",)).select(
        col("note").cast("string")
    )
    repaired_df = extract_fields(malformed_df, max_text_length=3, repair_utf8=True)
    assert_rows(
        repaired_df.select(col("note").cast("binary")), [("ab\ufffd".encode(),)]
    )


def test_for_each_item_passes_exact_aggregates_and_isolates_failures(spark):
    def report_metrics(item, metrics):
        if item == 2:
            raise KeyError("unlucky")
        return metrics

    df = spark.range(100, numPartitions=5).withColumn(
        "item", nullif(col("id") % 3, lit(0))
    )
    measures = {
        "top": F.max("id"),
        "median": Quantile("id", 0.5),
        "tens": "count(DISTINCT id div 10)",
    }
    run = partial(
        for_each_item, item="item", measures=measures, function=report_metrics
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results_df = run(df, result_schema="top bigint, median double, tens int")
    assert_rows(
        results_df,
        [
            (0, None, "success", 99, 49.5, 10, None),
            (1, 1, "success", 97, 49.0, 10, None),
            (2, 2, "failed", None, None, None, "KeyError: 'unlucky'"),
        ],
    )
    with pytest.raises(PythonException, match="unlucky"):
        run(df, result_schema="top bigint", fail_fast=True)
    with pytest.raises(CheckFailed):
        run(df.limit(0), result_schema="top bigint", fail_on_empty=True)


def test_push_batches_sends_complete_batches_and_retries_failures(spark, tmp_path):
    def flaky_sender(batch_no, rows):
        attempt_marker = tmp_path / f"attempt-{batch_no}"
        if batch_no == 2 or (batch_no == 1 and not attempt_marker.exists()):
            attempt_marker.touch()
            raise ConnectionError("busy")
        (tmp_path / f"sent-{batch_no}").write_text(str(rows.to_pydict()))

    results_df = push_batches(
        spark.range(10).repartition(3),
        "id",
        3,
        flaky_sender,
        2,
        retry_seconds=0,
        max_concurrent=2,
    )
    assert_rows(
        results_df,
        [
            (0, 0, 2, 3, True, 0, None),
            (1, 3, 5, 3, True, 0, None),
            (2, 6, 8, 3, False, 3, "ConnectionError: busy"),
            (3, 9, 9, 1, True, 0, None),
        ],
    )
    payloads = {file.name: file.read_text() for file in tmp_path.glob("sent-*")}
    assert payloads == {
        "sent-0": "{'id': [0, 1, 2]}",
        "sent-1": "{'id': [3, 4, 5]}",
        "sent-3": "{'id': [9]}",
    }


@pytest.mark.parametrize("max_concurrent", [None, 2])
@pytest.mark.parametrize(
    ("kind", "batches"),
    [
        ("bigint", {}),
        ("bigint", {0: [7]}),
        ("bigint", {0: [None] * 7}),
        ("bigint", {0: [1, None, None], 1: [2, 3, 4]}),
        ("bigint", {0: [None] * 4, 1: [1, *[2] * 8], 4: [3, 4, 4], 5: [5]}),
        (
            "bigint",
            {
                batch_no: [2**62 + 3 * batch_no + offset for offset in range(3)]
                for batch_no in range(21)
            },
        ),
        ("string", {0: ["", "10", None], 1: ["9", "Z", "a", "a"], 2: ["é", "🚚"]}),
    ],
)
def test_null_and_duplicate_keys_are_not_split_across_batches(
    spark, tmp_path, kind, batches, max_concurrent
):
    def sender(batch_no, rows):
        with open(tmp_path / str(batch_no), "x") as file:
            file.write(str((rows.column_names, sorted(rows["serial"].to_pylist()))))

    assignments = [
        (batch_no, key) for batch_no, keys in batches.items() for key in keys
    ]
    df = frame(
        spark, f"serial int, id {kind}", *enumerate(key for _, key in assignments)
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = push_batches(
            df, "id", 3, sender, max_concurrent=max_concurrent
        ).collect()
    assert_rows(
        actual,
        [
            (batch_no, keys[0], keys[-1], len(keys), True, 0, None)
            for batch_no, keys in batches.items()
        ],
    )
    for batch_no in batches:
        serials = [
            serial
            for serial, (assigned_batch, _) in enumerate(assignments)
            if assigned_batch == batch_no
        ]
        assert (tmp_path / str(batch_no)).read_text() == str(
            (["serial", "id"], serials)
        )


def test_sender_receives_all_columns_as_nullable(spark, tmp_path):
    def sender(batch_no, rows):
        (tmp_path / str(batch_no)).write_text(
            str([field.nullable for field in rows.schema])
        )

    push_batches(
        spark.range(3).withColumn("other", nullif("id", lit(0))), "id", 2, sender
    ).collect()
    assert [file.read_text() for file in tmp_path.iterdir()] == ["[True, True]"] * 2


def test_process_each_reports_invalid_results_as_per_row_errors(spark):
    responses = [{"text": "fine"}, {"text": "\ud800"}, {"text": 5}, None]
    results_df = process_each(
        spark.range(4, numPartitions=1),
        "id",
        lambda index: responses[index],
        "text string",
    )
    assert_rows(
        results_df.select("id", "text", col("error").isNull()),
        [(0, "fine", True), (1, None, False), (2, None, False), (3, None, False)],
    )
