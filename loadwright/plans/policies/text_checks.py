"""Data quality checks for policy text files that other offices deliver to the staging bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.errors import CheckFailed
from loadwright.operators.listings import filter_by_bucket
from loadwright.operators.text_records import (
    AmountRange,
    RecordLayout,
    TextQualityLimits,
    validate_amounts_by_file,
    check_records,
    find_duplicate_keys,
    quality_report,
    split_records,
    decode_text_files,
)
from loadwright.plans.policies.record_format import LAYOUT
from loadwright.sources.filesystem import write_json
from loadwright.sources.tables import read_table
from loadwright.workspace import checkpoint, resolve_output_folder


def text_record_checks(
    spark: SparkSession, tables: str, *, bucket: str = "stage"
) -> DataFrame:
    """Split the extract files into records and validate their required fields, date formats and date order."""
    records = split_records(_read_staged_files(spark, tables, bucket), LAYOUT)
    return check_records(records, LAYOUT).select(
        "object_key",
        "record_no",
        col("record_key").alias("policy_number"),
        "missing_fields",
        "start_date",
        "end_date",
        "format_ok",
        "order_ok",
    )


def text_duplicate_policies(
    spark: SparkSession, tables: str, *, bucket: str = "stage"
) -> DataFrame:
    """Find duplicate policy numbers in the text records, within a file or across files."""
    records = split_records(_read_staged_files(spark, tables, bucket), LAYOUT)
    return find_duplicate_keys(records, LAYOUT).withColumnRenamed(
        "record_key", "policy_number"
    )


def text_premium_ranges(
    spark: SparkSession,
    tables: str,
    *,
    bucket: str = "stage",
    label: str = "Gross Written Premium",
    low: int = 1_000,
    high: int = 75_000,
) -> DataFrame:
    """Count the records in each extract file whose premium is missing, unparseable or out of range."""
    return validate_amounts_by_file(
        _read_staged_files(spark, tables, bucket), LAYOUT, AmountRange(label, low, high)
    )


def text_extract_quality_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    bucket: str = "stage",
    limits: TextQualityLimits = TextQualityLimits(),
    min_score: float = 95,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Score the extract files on size, required patterns, completeness, duplicates and date rules.

    With ``stop_on_failure``, a score below ``min_score`` raises an error after the report has been written.
    """
    output = resolve_output_folder(spark, output, "text_extract_quality_report")
    report = write_quality_report(
        _read_staged_files(spark, tables, bucket), LAYOUT, limits, output
    )
    if stop_on_failure and (score := report.first().score) < min_score:
        raise CheckFailed(f"the text extract scores {score}, below {min_score}")
    return report


def write_quality_report(
    files: DataFrame, layout: RecordLayout, limits: TextQualityLimits, folder: str
) -> DataFrame:
    """Check text files, keep ``quality_metrics.json`` and ``quality_report.json``, and return the checks."""
    report = checkpoint(quality_report(files, layout, limits))
    spark = files.sparkSession
    checks = report.collect()
    write_json(
        spark,
        f"{folder}/quality_metrics.json",
        {check.check_name: check.observed for check in checks},
    )
    passed_by_check = {check.check_name: check.passed for check in checks}
    write_json(
        spark,
        f"{folder}/quality_report.json",
        {"score": checks[0].score, "passed": passed_by_check},
    )
    return report


def _read_staged_files(spark: SparkSession, tables: str, bucket: str) -> DataFrame:
    return decode_text_files(
        filter_by_bucket(read_table(spark, tables, "stored_objects"), bucket)
    )
