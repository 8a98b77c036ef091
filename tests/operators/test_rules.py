"""Test data quality rules, rule suites and quality gates."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count

from loadwright.errors import CheckFailed, ConfigurationError
from loadwright.operators import gates, rules
from loadwright.operators.frames import union_all
from loadwright.operators.suite import run_suite, with_failed_rules
from tests.support import NOON, assert_rows, frame


@pytest.fixture
def table(spark):
    return frame(
        spark,
        "id int, parent int, code string, `net.amount` double, at timestamp_ntz",
        (1, None, "AB-tail", 0.0, NOON),
        (2, 1, "xAB", math.nan, None),
        (3, 9, None, -1.0, NOON - timedelta(days=9)),
        (4, 9, None, None, None),
    )


@pytest.mark.parametrize(
    ("rule", "violations", "observed", "passed"),
    [
        (rules.NotNull("r", ["net.amount", "code", "absent"]), 4, 4.0, False),
        (rules.NotNull("r", ["parent"], tolerance=0.25), 1, 1.0, True),
        (rules.Range("r", "net.amount", 0, 0), 1, 1.0, False),
        (rules.Range("r", "at", min_value=NOON), 1, 1.0, False),
        (rules.Pattern("r", "code", "AB|CD"), 3, 3.0, False),
        (rules.Pattern("r", "code", "AB|CD", whole=True), 4, 4.0, False),
        (rules.Unique("r", ["parent", "code"]), 1, 1.0, False),
        (rules.Unique("r", ["net.amount"]), 1, 1.0, False),
        (rules.Completeness("r", ["id", "absent"], threshold=0.5), 4, 0.5, True),
        (rules.Referential("r", "parent", "id"), 1, 1.0, False),
        (
            rules.Freshness("r", "at", 1.5, NOON + timedelta(minutes=90)),
            None,
            1.5,
            True,
        ),
        (rules.Forbidden("r", {"sql": "parent > id"}), 2, 2.0, False),
        (rules.Custom("r", "max(id) = 4"), None, None, True),
        (
            rules.Function("r", lambda df: {"passed": False, "violations": df.count()}),
            4,
            4.0,
            False,
        ),
        (rules.Function("r", lambda df: df.count()), None, None, True),
    ],
    ids=lambda value: getattr(value, "rule_type", ""),
)
def test_rule_reports_expected_metrics_and_status(
    table, rule, violations, observed, passed
):
    results_df = run_suite(table, [rule]).select(
        "violations", "observed", "passed", "error", "total_count", "suite_passed"
    )
    assert_rows(results_df, [(violations, observed, passed, None, 4, passed)])


@pytest.mark.parametrize(
    "broken",
    [
        {"type": "unique", "columns": ["absent"]},
        {"type": "pattern", "column": "code", "pattern": "("},
        {"type": "custom", "expression": "max(absent) > 0"},
        {"type": "custom", "expression": "sum(1 / (id - 1)) > 0"},
        {"type": "function", "check": lambda df: 1 / 0},
        {"type": "no_such_type"},
        {"type": "range", "colum": "id"},
    ],
)
def test_rule_error_does_not_affect_other_rules(table, broken):
    suite = rules.rules_from_specs(
        [
            {"name": "sound", "type": "not_null", "columns": ["id"]},
            {"name": "broken", **broken},
        ]
    )
    results_df = run_suite(table, suite, threshold=0.5).select(
        "rule_name", "passed", col("error") != "", "suite_passed"
    )
    assert_rows(
        results_df, [("sound", True, None, True), ("broken", False, True, True)]
    )


def test_suite_raises_only_below_pass_threshold(table):
    suite = [rules.NotNull("ids", ["id"]), rules.NotNull("codes", ["code"])]
    run_suite(table, suite, threshold=0.5, fail_on_error=True)
    assert run_suite(table.limit(0), suite, fail_on_error=True).isEmpty()
    with pytest.raises(CheckFailed, match="failed rules: codes"):
        run_suite(table, suite, threshold=0.51, fail_on_error=True)


def test_quarantine_requires_row_level_rules(table):
    with pytest.raises(ConfigurationError):
        with_failed_rules(table, [rules.Unique("ids", ["id"])])


def test_quality_gates_summarize_and_enforce_checks(table):
    checks_df = union_all(
        [
            gates.check_row_count(table, "few", max_count=3),
            gates.check_freshness(table, "recent", "at", NOON + timedelta(hours=24)),
            gates.check_aggregates(table, {"coded": (count("code"), "equals", 2)}),
        ]
    )
    check_names = ["few", "recent", "coded"]
    checks_df = gates.with_summary_check(checks_df, "two", check_names, min_passed=2)
    checks_df = gates.with_summary_check(
        checks_df, "with_few", check_names, min_passed=2, required=["few"]
    )
    assert_rows(
        checks_df.select("check_name", "observed", "passed"),
        [
            ("few", 4, False),
            ("recent", 1, True),
            ("coded", 2, True),
            ("two", 2, True),
            ("with_few", 2, False),
        ],
    )
    gates.enforce_checks(checks_df.where("passed"))
    with pytest.raises(CheckFailed, match="few failed at 4"):
        gates.enforce_checks(checks_df)


def test_rule_specs_accept_long_form_aliases(spark):
    input_df = frame(
        spark,
        "id int, boss int, name string, seen timestamp_ntz",
        (1, 7, "Zoë", NOON),
        (2, 1, "a b", NOON),
    )
    specs = [
        {
            "type": "Consistency",
            "consistency_type": "referential",
            "parent_column": "id",
            "child_column": "boss",
        },
        {"type": "freshness", "timestamp_column": "seen"},
        {"type": "custom", "function": lambda df: df.count() == 2},
        {"type": "pattern", "column": "name", "pattern": r"^\w+$"},
        {"type": "custom", "function": "text is never run as code"},
    ]
    results_df = run_suite(input_df, rules.rules_from_specs(specs, as_of=NOON)).select(
        "rule_type", "violations", "passed"
    )
    expected = [
        ("referential", 1, False),
        ("freshness", None, True),
        ("function", None, True),
        ("pattern", 1, False),
    ]
    assert_rows(results_df, [*expected, ("invalid", None, False)])
