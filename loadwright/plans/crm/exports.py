"""Export data from the CRM."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from loadwright.functions.columns import any_of, matching_condition_names
from loadwright.functions.predicates import Condition, compile_filter
from loadwright.functions.times import timestamp_literal
from loadwright.operators.frames import extract_fields
from loadwright.operators.profile import summarize_daily_activity
from loadwright.operators.schemas import cast_text_columns, infer_text_types
from loadwright.sources.datasets import store, write_dataset
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder

OPTED_IN_US = {
    "all": [
        {"field": "opted_in", "value": True},
        {"field": "country_code", "value": "US"},
    ]
}
EXPORT_FILTERS = {
    "range": {
        "date_range": {"start_date": "2024-03-01", "end_date": "2024-03-31"},
        "conditions": [{"field": "country_code", "value": "CA"}],
    },
    "range_days": {
        "date_range": {
            "start_date": "2024-03-01",
            "end_date": "2024-03-31",
            "day_bounds": True,
        }
    },
    "all_of": {
        "conditions": [
            {"field": "country_code", "operator": "equals", "value": "US"},
            {"field": "age", "operator": "greater_equal", "value": 65},
            {"field": "age", "operator": "less_equal", "value": 120},
            {"field": "email", "operator": "contains", "value": "example.org"},
        ]
    },
    "any_of": {
        "logical_operator": "OR",
        "conditions": [
            {"field": "age", "operator": "less_than", "value": 18},
            {"field": "age", "operator": "greater_than", "value": 120},
            {"field": "country_code", "operator": "not_equals", "value": "US"},
            {"field": "card", "operator": "not_null"},
        ],
    },
    "half_range": {"date_range": {"start_date": "2024-03-01"}},
}


def crm_object_extract(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    fields: Sequence[str] | None = None,
    where: Condition | None = OPTED_IN_US,
    max_text_length: int | None = 8000,
) -> DataFrame:
    """Export contacts matching ``where`` to CSV, excluding columns added by the CRM API."""
    output = resolve_output_folder(spark, output, "crm_object_extract")
    extract = extract_fields(
        read_table(spark, tables, "crm_contacts"),
        fields,
        where,
        max_text_length=max_text_length,
    )
    write_report(
        spark,
        output,
        extracted_rows=write_dataset(
            extract, f"{output}/extract", "csv", mode="replace"
        ),
    )
    return extract


def crm_filtered_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    filters: Mapping[str, Mapping[str, Any]] = EXPORT_FILTERS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Write one contact export per named filter and return the matching (filter, contact) pairs.

    A single scan writes all exports to ``exports/filter_name=NAME``. Filters with no matches get an empty dataset.
    """
    output = resolve_output_folder(spark, output, "crm_filtered_export")
    contacts = read_table(spark, tables, "crm_contacts")
    metrics = Observation()
    predicates = {
        name: compile_filter(spec, date_field="created_at")
        for name, spec in filters.items()
    }
    matched = contacts.where(any_of(predicates.values())).withColumn(
        "filter_name", explode(matching_condition_names(predicates))
    )
    extract = extract_fields(matched, fields and [*fields, "filter_name"])
    observed = extract.observe(
        metrics, *(count_if(col("filter_name") == name).alias(name) for name in filters)
    )
    store(observed, f"{output}/exports", split_by="filter_name")
    for name, count in metrics.get.items():
        if count == 0:
            write_dataset(
                extract.drop("filter_name").limit(0),
                f"{output}/exports/filter_name={name}",
            )
    write_report(spark, output, exported_rows=metrics.get)
    return matched.select("filter_name", "contact_id", "created_at")


def crm_typed_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    table: str = "contact_loads",
    force_text: bool = False,
) -> DataFrame:
    """Export the table with string columns cast to their inferred types, or unchanged if ``force_text`` is set."""
    output = resolve_output_folder(spark, output, "crm_typed_export")
    source_df = read_table(spark, tables, table)
    column_types = checkpoint(infer_text_types(source_df))
    if force_text:
        column_types = column_types.withColumn("inferred_type", lit("string"))
    typed_df = cast_text_columns(
        source_df, dict(column_types.select("column_name", "inferred_type").collect())
    )
    write_report(
        spark,
        output,
        exported_rows=write_dataset(typed_df, f"{output}/export", mode="replace"),
    )
    return column_types


def daily_signup_activity(
    spark: SparkSession, tables: str, *, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Count new contacts, distinct emails and null emails per day."""
    recent = read_table(spark, tables, "crm_contacts").where(
        col("created_at") >= timestamp_literal(since)
    )
    daily_counts = summarize_daily_activity(recent, "created_at", "email")
    return daily_counts.toDF("signup_day", "user_count", "unique_emails", "null_emails")
