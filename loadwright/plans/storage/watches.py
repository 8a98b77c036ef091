"""Check for the arrival of files that loads depend on."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.listings import (
    FileWatch,
    summarize_watches,
    match_watched_files,
)
from loadwright.plans import AS_OF
from loadwright.sources.datasets import store
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

WATCHES = (
    {
        "name": "summaries",
        "bucket": "uploads",
        "template": "daily_feeds/{day}/summary_YYYYMMDD_[n].csv",
    },
    {
        "name": "today",
        "bucket": "uploads",
        "template": "daily_feeds/YYYY-MM-DD/policy_updates_{n}.csv",
        "min_bytes": 100,
        "max_age_hours": 6,
        "content_pattern": r"\Aid,name,value",
    },
    {
        "name": "ledger",
        "bucket": "mainframe",
        "template": "LEDGER.DAILY#{stamp}.dat",
        "min_bytes": 1,
        "expected_count": 1,
    },
    {"name": "done", "bucket": "stage", "template": "{name}.done"},
)


def file_pattern_watch(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    watches: Sequence[Mapping[str, Any]] = WATCHES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Tell for each watch whether its files are there. The valid ones are delivered in ``files/valid=true``."""
    output = resolve_output_folder(spark, output, "file_pattern_watch")
    file_watches = [FileWatch(**spec) for spec in watches]
    matches = match_watched_files(
        read_table(spark, tables, "stored_objects"), file_watches, as_of
    )
    return summarize_watches(
        store(matches, f"{output}/files", split_by="valid"), file_watches
    )
