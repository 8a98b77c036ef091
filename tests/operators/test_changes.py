"""Test keyed merges, diffs and change logs against in-memory reference results."""

import random

import pytest

from loadwright.errors import ConfigurationError
from loadwright.operators import merge
from loadwright.operators.change_log import ChangeLog
from loadwright.operators.joins import diff_by_key
from tests.support import assert_rows, frame

TARGET = [(1, "old"), (1, "twin"), (2, "old"), (None, "old")]
CHANGES = [(1, "new"), (3, "new")]


@pytest.mark.parametrize(
    ("operation", "expected"),
    [
        (merge.insert, [*TARGET, (3, "new")]),
        (merge.update, [(1, "new"), *TARGET[2:]]),
        (merge.upsert, [*CHANGES, *TARGET[2:]]),
        (merge.delete, TARGET[2:]),
    ],
)
def test_merge_operations_apply_changes_by_key(spark, operation, expected):
    target_df, changes_df = (
        frame(spark, "id int, value string", *rows) for rows in (TARGET, CHANGES)
    )
    assert_rows(operation(target_df, changes_df, ["id"]), expected)
    with pytest.raises(ConfigurationError):
        operation(target_df, changes_df, [])


def test_diff_by_key_preserves_duplicates_and_ignores_null_keys(spark):
    current_df = frame(spark, "id int, value string", *TARGET)
    previous_df = frame(spark, "id int, value string", (2, "x"), (5, "x"))
    added_df, removed_df = diff_by_key(current_df, previous_df, ["id"])
    assert_rows(added_df, TARGET[:2])
    assert_rows(removed_df, [(5, "x")])


def test_upsert_by_external_id_is_idempotent(spark):
    source_df = frame(
        spark,
        "id int, seq int, value string",
        (1, 1, "a"),
        (2, 3, "b"),
        (2, 2, "c"),
        (3, 4, None),
    )
    result = merge.upsert_by_external_id(
        frame(spark, "id int, value string", *TARGET), source_df, "id", "seq", ["value"]
    )
    merged_df = result.merged.drop("action")
    assert_rows(merged_df, [*TARGET[:2], (2, "b"), (3, None), (None, "old")])
    assert_rows(
        merge.upsert_by_external_id(
            merged_df, source_df, "id", "seq", ["value"]
        ).merged.drop("action"),
        merged_df,
    )


@pytest.mark.parametrize("seed", range(3))
def test_change_log_matches_sequential_replay(spark, seed):
    rng = random.Random(seed)
    operations = [
        "insert",
        "UPDATE",
        "update",
        "update",
        "Upsert",
        "delete",
        " delete",
        None,
    ]
    sequence_numbers = sorted(
        {rng.choice([1, -1]) * rng.getrandbits(rng.randint(3, 62)) for _ in range(3000)}
    )
    keys = [0] * 60 + [None, *range(1, 120)]
    records = [
        (seq, rng.choice(operations), rng.choice(keys), f"v{seq}")
        for seq in sequence_numbers
    ]
    initial_state = {key: (key, "first", "extra", None) for key in range(0, 200, 2)}

    state, expected = dict(initial_state), []
    for seq, operation, key, value in records:
        operation = (operation or "").lower()
        if operation not in ("insert", "update", "upsert", "delete"):
            result = "bad_operation"
        elif key is None:
            result = "missing_id"
        elif key in state:
            result = {"insert": "already_exists", "delete": "deleted"}.get(
                operation, "updated"
            )
        else:
            result = "created" if operation in ("insert", "upsert") else "not_found"
        if result == "deleted":
            del state[key]
        elif result in ("created", "updated"):
            state[key] = (key, value, state[key][2] if key in state else None, seq)
        expected.append((seq, result))

    log = ChangeLog("id", "seq", "op", ["value"])
    target_df = frame(
        spark,
        "id int, value string, extra string",
        *(row[:3] for row in initial_state.values()),
    )
    unordered_records = rng.sample(
        records + records[::7], len(records) + len(records[::7])
    )
    results_df = log.results(
        target_df,
        frame(
            spark, "seq bigint, op string, id int, value string", *unordered_records
        ).repartition(3),
    )
    assert_rows(results_df.select("seq", "result"), expected)
    assert_rows(log.apply(target_df, results_df), state.values())
