"""Run metadata and schema files for the policy extract."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
    struct,
    try_divide,
)

from loadwright.functions.columns import sum_or_zero
from loadwright.functions.json_values import to_json_object
from loadwright.functions.times import hours_between, timestamp_literal
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import (
    CURRENT_STATUSES,
    RUN_DATE,
    filter_current_policies,
)
from loadwright.plans.policies.record_format import LAYOUT
from loadwright.sources import filesystem
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

WORKFLOW = "policy_history_text_load"
UPSTREAM_TABLES = ["policy_history", "policy_lookups", "policy_endorsements"]
OPTIONAL_COLUMNS = ("policy_type_id", "coverage_territory", "broker_id")

# The name, type and description of each field of a text record.
RECORD_FIELDS = (
    ("policy_number", "string", "Number of the policy, kept by its renewals"),
    ("company", "string", "Name of the insured"),
    ("policy_type", "string", "Line of insurance"),
    ("coverage_territory", "string", "Where the cover applies"),
    ("broker_name", "string", "Broker who placed the policy"),
    ("policy_start_date", "date", "First day of cover"),
    ("policy_end_date", "date", "Last day of cover"),
    ("policy_status", "string", "Status at the time of the extract"),
    ("gross_written_premium", "decimal(18,2)", "Premium before deductions, in dollars"),
    ("net_written_premium", "decimal(18,2)", "Premium after deductions, in dollars"),
    (
        "deductible_amount",
        "decimal(18,2)",
        "What the insured pays of a claim, in dollars",
    ),
    ("coverage_limits", "string", "Limits of cover, as free text"),
    ("endorsements", "string", "Changes to the cover, oldest first"),
    ("created_date", "timestamp", "When the policy was entered, in UTC"),
    ("updated_date", "timestamp", "When the policy was last changed, in UTC"),
)


def policy_run_metadata(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write ``metadata.json`` and ``schema.json`` for one extract run, and return the main figures as written."""
    output = resolve_output_folder(spark, output, "policy_run_metadata")
    policies = filter_current_policies(
        read_table(spark, tables, "policy_history"), run_date
    )
    return write_run_metadata(
        compute_run_metrics(policies), output, run_date, as_of
    ).select(
        "workflow.execution_date",
        "processing.total_records",
        "processing.batches",
        "source.latest_created",
        "source.freshness_hours",
        "quality.duplicate_records",
        "quality.null_fields_percentage",
        "business_metrics.total_gross_premium",
        "metadata_json",
    )


def write_run_metadata(
    measures: DataFrame,
    folder: str,
    run_date: date,
    as_of: datetime,
    batch_size: int = 1000,
) -> DataFrame:
    """Write the metadata and schema files to ``folder``, then read back the metadata's sections and raw JSON.

    ``measures`` is the result of ``compute_run_metrics``.
    """
    spark = measures.sparkSession
    path = f"{folder}/metadata.json"
    sections = _build_metadata_sections(measures, run_date, as_of, batch_size)
    filesystem.write_text(spark, path, sections.select(to_json_object("*")).first()[0])
    schema = {
        "fields": [
            dict(zip(("name", "type", "description"), field)) for field in RECORD_FIELDS
        ],
        "text_format": {
            "delimiter": LAYOUT.separator,
            "encoding": "UTF-8",
            "compression": "gzip",
        },
    }
    filesystem.write_json(spark, f"{folder}/schema.json", schema)
    raw_df = spark.read.text(path, wholetext=True).withColumnRenamed(
        "value", "metadata_json"
    )
    return raw_df.select(
        from_json("metadata_json", sections.schema).alias("m"), "*"
    ).select("m.*", "metadata_json")


def compute_run_metrics(policies: DataFrame) -> DataFrame:
    """Aggregate the extracted ``policies`` into a single row of run metrics."""
    status_counts = (
        count_if(col("policy_status") == status).alias(status)
        for status in CURRENT_STATUSES
    )
    return policies.agg(
        count("*").alias("total_records"),
        F.max("created_date").alias("latest_created"),
        count_distinct("policy_number").alias("numbers"),
        sum(count_if(col(name).isNull()) for name in OPTIONAL_COLUMNS).alias("nulls"),
        sum_or_zero("gross_written_premium").alias("total_gross_premium"),
        struct(*status_counts).alias("policies_by_status"),
    )


def _build_metadata_sections(
    measures: DataFrame, run_date: date, as_of: datetime, batch_size: int
) -> DataFrame:
    row_count = col("total_records")
    processed_at = timestamp_literal(as_of)
    sections = {
        "workflow": {
            "name": WORKFLOW,
            "execution_date": run_date,
            "processed_at": processed_at,
        },
        "source": {
            "table": UPSTREAM_TABLES[0],
            "latest_created": col("latest_created"),
            "freshness_hours": hours_between(col("latest_created"), processed_at),
        },
        "processing": {
            "total_records": row_count,
            "batch_size": batch_size,
            "batches": ceil(row_count / batch_size),
        },
        "output": {"format": "text", "compression": "gzip", "folders": "yyyy/MM/dd"},
        "quality": {
            "duplicate_records": row_count - col("numbers"),
            "null_fields_percentage": try_divide(
                col("nulls") * 100, row_count * len(OPTIONAL_COLUMNS)
            ),
        },
        "lineage": {"upstream_tables": UPSTREAM_TABLES},
        "business_metrics": {
            name: col(name) for name in ("total_gross_premium", "policies_by_status")
        },
    }
    return measures.select(
        [
            struct(*(lit(value).alias(name) for name, value in fields.items())).alias(
                section
            )
            for section, fields in sections.items()
        ]
    )
