"""Read-only validation and profiling tasks."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.errors import CheckFailed
from loadwright.functions.paths import matches_template
from loadwright.functions.times import utc_now
from loadwright.operators.gates import enforce_checks, check_aggregates
from loadwright.operators.listings import FileWatch
from loadwright.operators.profile import full_profile
from loadwright.operators.rules import rules_from_specs
from loadwright.operators.schemas import (
    RequiredColumn,
    check_required_columns,
    enforce_required_columns,
)
from loadwright.operators.suite import run_suite
from loadwright.sources.datasets import Source, read_configured_source
from loadwright.sources.objects import walk_folder, with_bodies
from loadwright.workspace import checkpoint


def validate(
    spark: SparkSession,
    *,
    source: Source,
    rules: Sequence[Mapping[str, Any]],
    parents: Mapping[str, Source] | None = None,
    threshold: float = 0.95,
    as_of: datetime | None = None,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Validate a source against data quality rules. ``parents`` names the sources for referential integrity rules."""
    parent_dfs = {
        name: read_configured_source(spark, parent)
        for name, parent in (parents or {}).items()
    }
    suite = rules_from_specs(rules, parent_dfs, as_of)
    return run_suite(
        read_configured_source(spark, source), suite, threshold, stop_on_failure
    )


def profile(
    spark: SparkSession, *, source: Source, columns: Sequence[str] | None = None
) -> DataFrame:
    """Profile a source's columns using metrics appropriate to each data type."""
    return full_profile(read_configured_source(spark, source), columns)


def check_columns(
    spark: SparkSession,
    *,
    source: Source,
    required: Sequence[Mapping[str, Any]],
    stop_on_failure: bool = True,
) -> DataFrame:
    """Validate a source's required columns, each specified by ``name``, ``kind`` and ``nullable``."""
    required_columns = [RequiredColumn(**spec) for spec in required]
    results = checkpoint(
        check_required_columns(read_configured_source(spark, source), required_columns)
    )
    if stop_on_failure:
        enforce_required_columns(results)
    return results


def check_conditions(
    spark: SparkSession,
    *,
    source: Source,
    expectations: Mapping[str, Sequence],
    stop_on_failure: bool = True,
) -> DataFrame:
    """Check a source's aggregates against expected values, e.g. ``min_rows: ["count(*)", greater_than, 100]``."""
    results = checkpoint(
        check_aggregates(read_configured_source(spark, source), expectations)
    )
    if stop_on_failure:
        enforce_checks(results)
    return results


def find_files(
    spark: SparkSession,
    *,
    folder: str,
    template: str,
    min_bytes: int | None = None,
    max_age_hours: float | None = None,
    content_pattern: str | None = None,
    expected_count: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """List the input files a load requires, raising an error if they are not ready so that a scheduler can retry."""
    file_watch = FileWatch(
        template, folder, template, min_bytes, max_age_hours, content_pattern
    )
    files = walk_folder(spark, folder).where(
        matches_template(col("object_key"), template)
    )
    files = files if content_pattern is None else with_bodies(files, folder)
    valid_files = checkpoint(
        files.where(file_watch.is_valid(as_of or utc_now())).drop("body")
    )
    count = valid_files.count()
    is_ready = count > 0 if expected_count is None else count == expected_count
    if not is_ready:
        raise CheckFailed(f"{folder} holds {count} valid files for {template}")
    return valid_files
