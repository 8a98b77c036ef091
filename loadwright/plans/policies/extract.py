"""Policy table extracts: tabular data, text records and business metrics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from loadwright.functions.templates import render_template
from loadwright.functions.times import format_date_folder, timestamp_literal
from loadwright.operators.profile import aggregate_by_dimensions
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import (
    LOOKUPS,
    RUN_DATE,
    filter_current_policies,
    with_endorsements,
    with_lookup_names,
)
from loadwright.plans.policies.record_format import TEMPLATE
from loadwright.sources.datasets import store
from loadwright.sources.partitions import write_text_in_folders
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder


def policy_extract(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    since: date = RUN_DATE,
) -> DataFrame:
    """Extract current policies, enriched with lookup names and a concatenated ``policy_details`` column.

    The output in ``extract`` is sorted by creation date, then by policy number.
    """
    output = resolve_output_folder(spark, output, "policy_extract")
    policies = filter_current_policies(
        read_table(spark, tables, "policy_history"), since
    )
    policies = with_endorsements(
        policies, read_table(spark, tables, "policy_endorsements")
    )
    policies = with_lookup_names(
        policies, read_table(spark, tables, "policy_lookups"), *LOOKUPS
    )
    details = concat_ws(
        "; ",
        _format_labeled_field("Coverage Limits", "coverage_limits"),
        _format_labeled_field("Retention", "retention_amount", "0"),
        _format_labeled_field("Underwriter", "underwriter"),
        _format_labeled_field("Product", "product"),
        _format_labeled_field("Endorsements", "endorsements"),
    )
    extract_df = policies.select(
        "policy_id",
        "policy_number",
        col("company_name").alias("company"),
        "policy_type",
        "coverage_territory",
        "broker_name",
        "policy_start_date",
        "policy_end_date",
        "gross_written_premium",
        "net_written_premium",
        "deductible_amount",
        "policy_status",
        "created_date",
        "updated_date",
        details.alias("policy_details"),
    )
    return store(
        extract_df.orderBy("created_date", "policy_number", "policy_id"),
        f"{output}/extract",
    )


def policy_record_text(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    template: str = TEMPLATE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write policies as gzipped text records, partitioned by creation date under ``records/yyyy/MM/dd``."""
    output = resolve_output_folder(spark, output, "policy_record_text")
    lookups = read_table(spark, tables, "policy_lookups")
    policies = with_lookup_names(
        read_table(spark, tables, "policy_history"), lookups, "policy_types", "brokers"
    )
    policies = policies.withColumn("extracted_at", timestamp_literal(as_of))
    date_folder = format_date_folder(col("created_date"))
    record = render_template(template, policies.schema)
    records = checkpoint(
        policies.select(
            "policy_id", date_folder.alias("folder"), record.alias("record")
        )
    )
    write_text_in_folders(
        records, f"{output}/records", col("record"), col("folder"), "policy_id"
    )
    return records


def policy_business_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate policy counts and premiums, overall and by status, territory and broker."""
    lookups = read_table(spark, tables, "policy_lookups")
    policies = with_lookup_names(
        read_table(spark, tables, "policy_history"), lookups, "brokers"
    )
    dimensions = {
        "status": col("policy_status"),
        "territory": col("coverage_territory"),
        "broker": col("broker_name"),
    }
    return aggregate_by_dimensions(
        policies, dimensions, "gross_written_premium"
    ).select(
        "dimension",
        "dimension_value",
        col("rows").alias("policies"),
        col("total").alias("total_premium"),
        col("average").alias("average_premium"),
        col("median").alias("median_premium"),
    )


def _format_labeled_field(label: str, column_name: str, default: str = "N/A") -> Column:
    return concat(
        lit(f"{label}: "), coalesce(col(column_name).cast("string"), lit(default))
    )
