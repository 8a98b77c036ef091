"""End-to-end policy load: validate the source, extract to text, check quality, write metadata and archive."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
)

from loadwright.errors import CheckFailed
from loadwright.functions.columns import any_of, sum_or_zero
from loadwright.functions.predicates import Condition
from loadwright.functions.templates import render_template
from loadwright.functions.text import escape_line_breaks
from loadwright.functions.times import format_date_folder, timestamp_literal
from loadwright.operators.frames import create_local_df
from loadwright.operators.gates import enforce_checks, check_freshness
from loadwright.operators.text_records import (
    TextQualityLimits,
    read_delimited_text_files,
    split_records,
)
from loadwright.plans import AS_OF
from loadwright.plans.policies import record_format
from loadwright.plans.policies.inputs import (
    RUN_DATE,
    filter_current_policies,
    with_endorsements,
    with_lookup_names,
)
from loadwright.plans.policies.metadata import (
    WORKFLOW,
    compute_run_metrics,
    write_run_metadata,
)
from loadwright.plans.policies.notices import (
    RECIPIENTS,
    LoadOutcome,
    write_load_notices,
    quality_score,
)
from loadwright.plans.policies.text_checks import write_quality_report
from loadwright.session import run_concurrently
from loadwright.sources import filesystem
from loadwright.sources.archives import archive_files
from loadwright.sources.audit_log import AuditLog
from loadwright.sources.datasets import store
from loadwright.sources.partitions import write_text_in_folders
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

# The archive is the authoritative copy, so its records also include endorsements and preserve line breaks (escaped).
TEMPLATE = record_format.TEMPLATE.replace(
    "{coverage_limits}\n", "{coverage_limits}\nEndorsements: {endorsements}\n"
)
LAYOUT = replace(record_format.LAYOUT, escaped_values=True)

# Renewals reuse policy numbers, so duplicates are expected and only these quality checks can fail the load.
GATING_CHECKS = ("records", "completeness")

_SUMMARY_SCHEMA = "created_day date, records bigint, distinct_numbers bigint, incomplete bigint, gross_premium decimal(28,2)"


def policy_history_text_load(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    archive: str | None = None,
    run_date: date = RUN_DATE,
    as_of: datetime = AS_OF,
    limits: TextQualityLimits = TextQualityLimits(),
    recipients: Mapping[str, Condition] = RECIPIENTS,
    stop_on_failure: bool = False,
) -> DataFrame:
    """Export policies created since ``run_date`` to text, archive them, and return a daily summary of the archive.

    ``output`` contains ``text/RUN_DATE`` (gzip files and their metadata), ``quality/RUN_DATE``, the ``audit``
    events and, unless ``archive`` specifies another folder, ``archive/RUN_DATE``. A stale source or a failed
    quality check aborts the run and returns an empty DataFrame, or raises if ``stop_on_failure`` is set.
    Notices for ``recipients`` are written to ``outbox`` regardless of the outcome.

    Each step overwrites its previous output, so reruns are safe. A run interrupted after the extract step
    resumes from the files and metrics it already wrote, even if the source has since changed.
    """
    output = resolve_output_folder(spark, output, WORKFLOW)
    load = _TextLoad(
        spark, tables, output, archive or f"{output}/archive", run_date, as_of, limits
    )
    audit = AuditLog(
        spark, f"{output}/audit", WORKFLOW, f"{run_date}_{uuid.uuid4().hex[:8]}"
    )
    try:
        with audit.job():
            for step in (
                load.validate_source,
                load.extract,
                load.check_quality,
                load.describe,
                load.archive,
            ):
                with audit.task(step.__name__):
                    step()
    except CheckFailed as error:
        load.mark("refused")
        if stop_on_failure:
            raise
        logger.warning("the load for %s ended early: %s", run_date, error)
        return create_local_df(spark, [], _SUMMARY_SCHEMA)
    finally:
        write_load_notices(
            spark, f"{output}/outbox", as_of.date(), load.outcome, recipients
        )
    load.mark("finished")
    return load.archived_by_day()


class _TextLoad:
    """Steps and state of the policy text load for a single run date."""

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        output: str,
        archive: str,
        run_date: date,
        as_of: datetime,
        limits: TextQualityLimits,
    ):
        self.spark, self.tables = spark, tables
        self.run_date = run_date
        self.as_of = as_of
        self.limits = limits
        self.text_folder = f"{output}/text/{run_date}"
        self.quality_folder = f"{output}/quality/{run_date}"
        self.archive_folder = f"{archive}/{run_date}"
        self.progress_file = f"{output}/progress/{run_date}"
        self.measures_folder = f"{output}/measures/{run_date}"
        self.outcome = LoadOutcome("failed")
        self.history = read_table(spark, tables, "policy_history")
        self.policies = filter_current_policies(self.history, run_date)

    def validate_source(self) -> None:
        try:
            enforce_checks(
                check_freshness(self.history, "source", "created_date", self.as_of)
            )
        except CheckFailed:
            self.outcome = LoadOutcome("refused")
            raise

    def extract(self) -> None:
        if self.progress() == "extracted":
            logger.info("resuming from the text in %s", self.text_folder)
            return
        policies = with_endorsements(
            self.policies, read_table(self.spark, self.tables, "policy_endorsements")
        )
        lookups = read_table(self.spark, self.tables, "policy_lookups")
        policies = with_lookup_names(policies, lookups, "policy_types", "brokers")
        policies = policies.withColumn("extracted_at", timestamp_literal(self.as_of))
        record = render_template(
            TEMPLATE, policies.schema, on_one_line=escape_line_breaks
        )
        date_folder = format_date_folder(col("created_date"))
        write_text = partial(
            write_text_in_folders,
            policies,
            self.text_folder,
            record,
            date_folder,
            "policy_id",
        )
        run_concurrently(
            self.spark,
            [
                write_text,
                partial(
                    store, compute_run_metrics(self.policies), self.measures_folder
                ),
            ],
        )
        self.mark("extracted")

    def check_quality(self) -> None:
        files = read_delimited_text_files(self.spark, self.text_folder, LAYOUT)
        report = write_quality_report(files, LAYOUT, self.limits, self.quality_folder)
        observed = dict(report.select("check_name", "observed").collect())
        run_metrics = self.measures().first()
        self.outcome = replace(
            self.outcome,
            records=observed["records"],
            active_policies=run_metrics.policies_by_status["ACTIVE"],
            gross_premium=run_metrics.total_gross_premium,
            quality_score=quality_score(observed["records"], observed["completeness"]),
        )
        enforce_checks(report.where(col("check_name").isin(*GATING_CHECKS)))

    def describe(self) -> None:
        write_run_metadata(self.measures(), self.text_folder, self.run_date, self.as_of)

    def archive(self) -> None:
        archive_files(self.spark, self.text_folder, self.archive_folder)
        self.outcome = replace(self.outcome, status="success")

    def measures(self) -> DataFrame:
        return self.spark.read.parquet(self.measures_folder)

    def archived_by_day(self) -> DataFrame:
        records = split_records(
            read_delimited_text_files(
                self.spark, f"{self.archive_folder}/entries", LAYOUT
            ),
            LAYOUT,
        )
        record = col("record")
        created_day = to_date(
            regexp_extract("object_key", r"(\d+/\d+/\d+)/[^/]*\z", 1), "yyyy/MM/dd"
        )
        is_incomplete = any_of(
            LAYOUT.lacks(record, label) for label in LAYOUT.required_labels
        )
        premium = regexp_replace(
            LAYOUT.field(record, "Gross Written Premium"), "[$,]", ""
        ).cast("decimal(18,2)")
        return records.groupBy(created_day.alias("created_day")).agg(
            count("*").alias("records"),
            count_distinct(
                coalesce(LAYOUT.field(record, LAYOUT.key_label), lit(""))
            ).alias("distinct_numbers"),
            count_if(is_incomplete).alias("incomplete"),
            sum_or_zero(premium).alias("gross_premium"),
        )

    def progress(self) -> str | None:
        file_exists = filesystem.exists(self.spark, self.progress_file)
        return (
            filesystem.read_text(self.spark, self.progress_file)
            if file_exists
            else None
        )

    def mark(self, status: str) -> None:
        filesystem.write_text(self.spark, self.progress_file, status)
