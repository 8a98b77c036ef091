"""Notices for every policy load outcome. They are written to an outbox; this module does not send them."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loadwright.functions.columns import all_of, is_true, sum_or_zero
from loadwright.functions.predicates import Condition, compile_condition
from loadwright.operators.frames import create_local_df
from loadwright.operators.text_records import TextQualityLimits
from loadwright.plans import AS_OF
from loadwright.plans.policies.inputs import (
    RUN_DATE,
    filter_current_policies,
    with_lookup_names,
)
from loadwright.sources import filesystem
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

RECIPIENTS = {
    "ops": {"field": "status", "operator": "not_null"},
    "quality": {"field": "quality_score", "operator": "less_than", "value": 95},
    "capacity": {"field": "records", "operator": "greater_than", "value": 10_000},
}
SUBJECT = "Policy load of {as_of}: {status}"
BODY = """\
Status: {status}
Records: {records}, of them active: {active_policies}
Gross premium: {gross_premium}
Quality score: {quality_score}"""

_OUTCOME_SCHEMA = "status string, records bigint, active_policies bigint, gross_premium decimal(28,2), quality_score double"
_NOTICE_SCHEMA = (
    f"as_of date, recipient string, {_OUTCOME_SCHEMA}, subject string, body string"
)


@dataclass(frozen=True)
class LoadOutcome:
    """A load's final status (``success``, ``failed`` or ``refused``) and any metrics collected before it ended."""

    status: str
    records: int | None = None
    active_policies: int | None = None
    gross_premium: Decimal | None = None
    quality_score: float | None = None


def policy_load_notices(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    load_days: Sequence[date] = (AS_OF.date(), AS_OF.date() + timedelta(days=2)),
    run_date: date = RUN_DATE,
    limits: TextQualityLimits = TextQualityLimits(),
    recipients: Mapping[str, Condition] = RECIPIENTS,
    subject: str = SUBJECT,
    body: str = BODY,
) -> DataFrame:
    """Write policy load notices for each date in ``load_days``, and return all notices in ``outbox``.

    A load is refused if no policy has been created since the start of the previous day. Metrics are computed once
    and reused for all dates.
    """
    outbox = f"{resolve_output_folder(spark, output, 'policy_load_notices')}/outbox"
    history = read_table(spark, tables, "policy_history")
    latest_created = (
        history.agg(F.max("created_date").cast("timestamp_ntz")).first()[0]
        or datetime.min
    )
    lookups = read_table(spark, tables, "policy_lookups")
    outcome = _compute_load_outcome(
        with_lookup_names(
            filter_current_policies(history, run_date), lookups, "policy_types"
        ),
        limits,
    )
    for load_date in load_days:
        is_fresh = latest_created >= datetime.combine(
            load_date - timedelta(days=1), time()
        )
        write_load_notices(
            spark,
            outbox,
            load_date,
            outcome if is_fresh else LoadOutcome("refused"),
            recipients,
            subject,
            body,
        )
    return read_outbox(spark, outbox)


def write_load_notices(
    spark: SparkSession,
    outbox: str,
    load_date: date,
    outcome: LoadOutcome,
    recipients: Mapping[str, Condition] = RECIPIENTS,
    subject: str = SUBJECT,
    body: str = BODY,
) -> None:
    """Write a notice for each recipient whose condition matches the outcome.

    Templates can reference ``as_of`` and the outcome's fields. Notice files are keyed by load date, status and
    recipient, so reruns are idempotent, while a failed load that later succeeds still produces a success notice.
    """
    fields = asdict(outcome)
    context = {"as_of": load_date} | {
        name: "N/A" if value is None else value for name, value in fields.items()
    }
    message = {"subject": subject.format_map(context), "body": body.format_map(context)}
    conditions = [
        is_true(compile_condition(condition)) for condition in recipients.values()
    ]
    (matches,) = (
        create_local_df(spark, [list(fields.values())], _OUTCOME_SCHEMA)
        .select(conditions)
        .collect()
    )
    for recipient, should_notify in zip(recipients, matches):
        path = f"{outbox}/{load_date}_{outcome.status}_{quote(recipient, safe='')}.json"
        if should_notify and not filesystem.exists(spark, path):
            temp_path = f"{outbox}/_draft"
            filesystem.write_json(
                spark,
                temp_path,
                {"as_of": load_date, "recipient": recipient, **fields, **message},
            )
            filesystem.move(spark, {temp_path: path})


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Read all notices written by ``write_load_notices``."""
    if not filesystem.exists(spark, outbox):
        return create_local_df(spark, [], _NOTICE_SCHEMA)
    return spark.read.schema(_NOTICE_SCHEMA).json(outbox, mode="FAILFAST")


def quality_score(row_count: int, incomplete_count: int) -> float:
    """Return the percentage of records that have all required fields, or 0 if there are no records."""
    return 100 * (row_count - incomplete_count) / row_count if row_count else 0.0


def _compute_load_outcome(
    policies: DataFrame, limits: TextQualityLimits
) -> LoadOutcome:
    is_complete = all_of(
        col(name).rlike(r"[^ \r\n]")
        for name in ("policy_number", "company_name", "policy_type")
    )
    row_count, active_count, premium, incomplete_count = policies.agg(
        count("*"),
        count_if(col("policy_status") == "ACTIVE"),
        sum_or_zero("gross_written_premium"),
        count_if(~is_true(is_complete)),
    ).first()
    passed = (
        row_count >= limits.min_records
        and 100 * incomplete_count <= limits.max_incomplete_percent * row_count
    )
    return LoadOutcome(
        "success" if passed else "failed",
        row_count,
        active_count,
        premium,
        quality_score(row_count, incomplete_count),
    )
