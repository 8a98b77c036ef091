"""Referential integrity checks that find orphaned foreign key values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from loadwright.functions.columns import column, sum_or_zero
from loadwright.operators.frames import create_local_df, union_all
from loadwright.operators.ordering import get_top_n_per_group


class ForeignKey(NamedTuple):
    """A named reference from a child column to a parent column, which may be in the same table."""

    name: str
    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def build_orphan_report(
    foreign_keys: Sequence[ForeignKey], max_examples: int = 10
) -> DataFrame:
    """Report each foreign key's distinct orphan count, orphan row count, and smallest orphans as ``examples``.

    An orphan is a non-null value that is missing from the parent column. All foreign keys share one join, so their
    values need a common type. Child values are aggregated before the join, so a skewed value is shuffled only once
    per task.
    """
    keys = ["relation", "value"]
    children = union_all(
        _select_non_null_values(fk.name, fk.child, fk.child_column)
        for fk in foreign_keys
    )
    parents = union_all(
        _select_non_null_values(fk.name, fk.parent, fk.parent_column)
        for fk in foreign_keys
    )
    orphans = (
        children.groupBy(*keys)
        .agg(count("*").alias("rows"))
        .join(parents.distinct(), keys, "left_anti")
    )

    if len(foreign_keys) == 1:
        examples_df = orphans.orderBy("value").limit(max_examples)
    else:
        examples_df = get_top_n_per_group(
            orphans, ["relation"], [col("value")], max_examples
        )
    report_parts = [
        orphans,
        examples_df.select("relation", struct("value", "rows").alias("example")),
        create_local_df(
            orphans.sparkSession, [(fk.name,) for fk in foreign_keys], "relation string"
        ),
    ]
    return (
        union_all(report_parts)
        .groupBy("relation")
        .agg(
            count("value").alias("orphan_count"),
            sum_or_zero("rows").alias("orphan_rows"),
            (count("value") == 0).alias("passed"),
            sort_array(collect_list("example"))["value"].alias("examples"),
        )
    )


def _select_non_null_values(relation: str, table: DataFrame, name: str) -> DataFrame:
    return table.where(column(name).isNotNull()).select(
        lit(relation).alias("relation"), column(name).alias("value")
    )
