"""Run a sequence of steps on a staging table and record table statistics after each."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from loadwright.errors import TableStateError, require_choice
from loadwright.functions.columns import column
from loadwright.operators.frames import create_local_df
from loadwright.sources import catalog

ACTIONS = ("create", *catalog.LOAD_MODES, "truncate", "drop")

_RECORD_SCHEMA = "step_no int, succeeded boolean, row_count bigint, null_count bigint, column_count int"


class TableStep(NamedTuple):
    """One of ``ACTIONS``, with ``rows`` supplying its data or schema and a ``rule`` for existing or missing tables."""

    action: str
    rows: DataFrame | None = None
    rule: str = "raise"


def run_table_steps(
    spark: SparkSession, table: str, steps: Sequence[TableStep], null_check_col: str
) -> DataFrame:
    """Run the steps in order, recording the row count, ``null_check_col`` null count and column count after each.

    A step that violates its table existence rule changes nothing and is recorded with ``succeeded`` set to false.
    The counts are null when the table does not exist.
    """
    for step in steps:
        require_choice("action", step.action, ACTIONS)
    records = []
    for step_no, step in enumerate(steps, 1):
        succeeded = _try_run_step(spark, table, step)
        records.append(
            (step_no, succeeded, *_collect_table_stats(spark, table, null_check_col))
        )
    return create_local_df(spark, records, _RECORD_SCHEMA)


def _try_run_step(spark: SparkSession, table: str, step: TableStep) -> bool:
    try:
        match step.action:
            case "create":
                catalog.create_table(spark, table, step.rows.schema, step.rule)
            case "drop":
                catalog.drop_table(spark, table, step.rule)
            case "truncate":
                catalog.truncate_table(spark, table)
            case mode:
                catalog.bulk_load(step.rows, table, mode)
    except TableStateError:
        return False
    return True


def _collect_table_stats(
    spark: SparkSession, table: str, null_check_col: str
) -> tuple[int | None, int | None, int | None]:
    if not spark.catalog.tableExists(table):
        return None, None, None
    df = spark.table(table)
    return *df.agg(count("*"), count_if(column(null_check_col).isNull())).first(), len(
        df.columns
    )
