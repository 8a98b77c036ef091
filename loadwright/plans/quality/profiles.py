"""Column profiling for the input tables. ``table`` and ``columns`` select what to profile."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators import profile
from loadwright.operators.frames import union_all
from loadwright.operators.schemas import infer_extract_schema
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

MEASURES = {
    "policy_history": (
        "gross_written_premium",
        "net_written_premium",
        "deductible_amount",
        "retention_amount",
    ),
    "crm_contacts": ("age", "balance"),
}
LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def profile_columns(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    table: str = "crm_contacts",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compute exact null and distinct counts per column, and write a table summary to ``report.json``."""
    df = read_table(spark, tables, table)
    write_report(
        spark,
        resolve_output_folder(spark, output, "profile_columns"),
        **profile.summarize_dataset(df, columns),
    )
    return profile.basic_profile(df, columns)


def profile_numeric(
    spark: SparkSession,
    tables: str,
    *,
    measures: Mapping[str, Sequence[str]] = MEASURES,
) -> DataFrame:
    """Compute exact statistics, including quartiles, for the given numeric columns of each table."""
    unpivoted_dfs = [
        profile.unpivot_numeric_columns(read_table(spark, tables, table), columns)
        for table, columns in measures.items()
    ]
    return profile.numeric_profile(union_all(unpivoted_dfs))


def profile_text(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "crm_contacts",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Profile the text columns: lengths, empty and blank values, and the five most common values."""
    return profile.text_profile(read_table(spark, tables, table), columns)


def profile_datetime(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "policy_history",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Profile the date and time columns: their range, and the most common year, month and weekday."""
    return profile.datetime_profile(read_table(spark, tables, table), columns)


def profile_approx_distinct(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "policy_history",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each column's distinct count in one scan, for tables where exact counts are too expensive."""
    return profile.approximate_distinct_profile(
        read_table(spark, tables, table), columns
    )


def profile_approx_quartiles(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "lineitem",
    columns: Sequence[str] | None = LINE_ITEM_MEASURES,
) -> DataFrame:
    """Estimate the quartiles of numeric columns in one scan, with a relative rank error of at most 0.001."""
    return profile.approximate_quartile_profile(
        read_table(spark, tables, table), columns
    )


def bi_extract_schema(
    spark: SparkSession,
    tables: str,
    *,
    names: Sequence[str] = ("policy_history", "crm_contacts"),
) -> DataFrame:
    """Derive table schemas for BI extracts, inferring nullability from the data."""
    return union_all(
        infer_extract_schema(read_table(spark, tables, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    )
