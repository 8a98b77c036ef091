"""Tests for compiling declarative conditions and filters into Spark predicates."""

from datetime import datetime

import pytest

from loadwright.errors import ConfigurationError
from loadwright.functions.predicates import compile_condition, compile_filter
from tests.support import frame

FRIDAY_MORNING = datetime(2024, 3, 1, 9)
FRIDAY_FIVE = datetime(2024, 3, 1, 17, 0, 30)
SATURDAY = datetime(2024, 3, 2)


@pytest.fixture
def selected(spark):
    rows = [
        (1, "abc", FRIDAY_MORNING),
        (2, "", FRIDAY_FIVE),
        (3, "b", SATURDAY),
        (4, None, None),
    ]
    df = frame(spark, "id int, name string, at timestamp_ntz", *rows)
    return lambda predicate: [row.id for row in df.where(predicate).collect()]


@pytest.mark.parametrize(
    ("field", "op", "value", "ids"),
    [
        ("name", "equals", "", [2]),
        ("name", "not_equals", "b", [1, 2]),
        ("id", "greater_than", 3, [4]),
        ("id", "less_equal", 2, [1, 2]),
        ("id", "contains", 3, [3]),
        ("name", "contains", "b", [1, 3]),
        ("name", "in", ["b", "c"], [3]),
        ("name", "exists", None, [1, 2, 3]),
        ("name", "is_null", None, [4]),
        ("at", "greater_equal", SATURDAY, [3]),
        ("at", "weekend", None, [3]),
        ("at", "weekday_in", [4], [1, 2]),
        ("at", "business_hours", None, [1]),
        ("at", "time_after", "17:00", [2]),
        ("at", "time_before", "09:00", [1, 3]),
        ("at", "time_between", ["09:01", "17:00"], [2]),
        ("name", "sounds_like", "b", []),
    ],
)
def test_comparisons(selected, field, op, value, ids):
    assert (
        selected(compile_condition({"field": field, "operator": op, "value": value}))
        == ids
    )


def test_nested_conditions(selected):
    is_odd = {"sql": "id % 2 = 1"}
    nested = {
        "any": [{"not": is_odd}, {"all": [is_odd, {"field": "name", "value": "b"}]}]
    }
    assert selected(compile_condition(nested)) == [2, 3, 4]
    with pytest.raises(ConfigurationError):
        compile_condition({"column": "id"})


@pytest.mark.parametrize(
    ("spec", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"logical_operator": "or"}, [1, 2, 3, 4]),
        (
            {
                "date_range": {"start_date": FRIDAY_MORNING, "end_date": "2024-03-02"},
                "conditions": [{"sql": "false"}],
            },
            [2],
        ),
        (
            {
                "date_range": {
                    "start_date": "2024-03-01",
                    "end_date": "2024-03-01",
                    "day_bounds": True,
                }
            },
            [1, 2],
        ),
        (
            {
                "date_range": {"end_date": "2024-03-01"},
                "conditions": [{"field": "id", "value": 4}],
            },
            [4],
        ),
        (
            {"conditions": [{"field": "name", "value": "abc"}], "max_value_length": 3},
            [1],
        ),
    ],
)
def test_filters(selected, spec, ids):
    assert selected(compile_filter(spec, date_field="at")) == ids


@pytest.mark.parametrize(
    "spec",
    [
        {"condition": []},
        {"conditions": [{"field": "id", "op": "less_than", "value": 1}]},
        {"date_range": {"from": "2024-01-01", "end_date": "2024-02-01"}},
    ],
)
def test_rejects_unknown_settings(spark, spec):
    with pytest.raises(ConfigurationError, match="unknown settings"):
        compile_filter(spec)


@pytest.mark.parametrize(
    ("operator", "value", "ids"),
    [
        ("greaterThanOrEqual", 11, [11]),
        ("IN", [1, 99], [1]),
        ("between", [2, 3], [2, 3]),
        ("like", "1_", [10, 11]),
    ],
)
def test_crm_filter_operators(spark, operator, value, ids):
    predicate = compile_filter(
        {"conditions": [{"field": "id", "operator": operator, "value": value}]}
    )
    assert [row.id for row in spark.range(12).where(predicate).collect()] == ids


def test_rejects_overlong_value_instead_of_truncating(spark):
    with pytest.raises(ConfigurationError, match="more than 3 characters"):
        compile_filter(
            {
                "conditions": [{"field": "name", "value": "abcdef"}],
                "max_value_length": 3,
            }
        )
