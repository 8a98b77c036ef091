"""Data quality checks that determine whether a load can start or continue.

A check is a single-row DataFrame with at least the columns ``check_name``, ``observed`` and ``passed``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from loadwright.errors import CheckFailed
from loadwright.functions.columns import all_of, is_true
from loadwright.functions.predicates import Condition, compare, compile_condition
from loadwright.functions.times import hours_between, timestamp_literal
from loadwright.operators.frames import create_local_df

_READINESS_SCHEMA = "table_name string, table_exists boolean, row_count bigint, latest timestamp_ntz, age_hours double, ready boolean"


def check_row_count(
    df: DataFrame,
    name: str,
    min_count: int = 1,
    max_count: int | None = None,
    time_column: str | None = None,
) -> DataFrame:
    """Check that the row count is within bounds, and report the ``earliest`` and ``latest`` of ``time_column``."""
    row_count = count("*")
    passed = (
        row_count >= min_count
        if max_count is None
        else row_count.between(min_count, max_count)
    )
    timestamp = (col(time_column) if time_column else lit(None)).cast("timestamp_ntz")
    return df.agg(
        lit(name).alias("check_name"),
        row_count.alias("observed"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
        passed.alias("passed"),
    )


def check_freshness(
    df: DataFrame,
    name: str,
    time_column: str,
    as_of: datetime,
    max_age_hours: float = 24,
    min_count: int = 1,
) -> DataFrame:
    """Check that at least ``min_count`` rows are no more than ``max_age_hours`` older than ``as_of``."""
    recent_df = df.where(
        col(time_column) >= timestamp_literal(as_of - timedelta(hours=max_age_hours))
    )
    return check_row_count(recent_df, name, min_count, time_column=time_column)


def check_aggregates(
    df: DataFrame, expectations: Mapping[str, tuple[Column | str, str, Any]]
) -> DataFrame:
    """Return one check per named ``(aggregate, operator, expected)`` tuple, all evaluated in a single scan.

    An aggregate is a numeric Column or SQL expression: ``{"emails": ("count_if(email IS NULL)", "equals", 0)}``.
    """
    checks = []
    for name, (aggregate, op, expected) in expectations.items():
        observed = expr(aggregate) if isinstance(aggregate, str) else aggregate
        passed = is_true(compare(observed, op, expected))
        checks.append(
            struct(
                lit(name).alias("check_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
        )
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def with_summary_check(
    checks: DataFrame,
    name: str,
    check_names: Sequence[str],
    min_passed: int | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Append a summary check that counts how many of ``check_names`` passed.

    It passes if at least ``min_passed`` of them (all by default) passed, including every ``required`` check.
    """
    passed_count = count("*")
    meets_minimum = passed_count >= (
        len(check_names) if min_passed is None else min_passed
    )
    has_required = all_of(
        count_if(col("check_name") == check_name) > 0 for check_name in required
    )
    summary = checks.where(col("check_name").isin(*check_names) & col("passed")).agg(
        lit(name).alias("check_name"),
        passed_count.alias("observed"),
        (meets_minimum & has_required).alias("passed"),
    )
    return checks.unionByName(summary, allowMissingColumns=True)


def enforce_checks(checks: DataFrame) -> None:
    """Raise ``CheckFailed`` if any check failed."""
    if failed := checks.where(~col("passed")).collect():
        raise CheckFailed(
            "; ".join(
                f"check {row.check_name} failed at {row.observed}" for row in failed
            )
        )


def check_table_readiness(
    spark: SparkSession,
    name: str,
    table: DataFrame | None,
    *,
    as_of: datetime,
    min_rows: int = 1,
    where: Condition | None = None,
    time_column: str | None = None,
    max_age_hours: float | None = None,
) -> DataFrame:
    """Return one row reporting whether ``table`` (None if missing) meets the row count and freshness thresholds.

    ``where`` applies only to the row count; the age is computed over the whole table.
    """
    if table is None:
        return create_local_df(
            spark, [(name, False, None, None, None, False)], _READINESS_SCHEMA
        )
    row_count = count("*") if where is None else count_if(compile_condition(where))
    latest = F.max(time_column or lit(None)).cast("timestamp_ntz")
    age_hours = hours_between(latest, timestamp_literal(as_of))
    is_fresh = (
        lit(True) if max_age_hours is None else is_true(age_hours <= max_age_hours)
    )
    return table.agg(
        lit(name).alias("table_name"),
        lit(True).alias("table_exists"),
        row_count.alias("row_count"),
        latest.alias("latest"),
        age_hours.alias("age_hours"),
        ((row_count >= min_rows) & is_fresh).alias("ready"),
    )
