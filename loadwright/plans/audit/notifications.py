"""Generate notifications for workflow runs that failed or missed their SLA."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, when

from loadwright.functions.templates import render_template
from loadwright.functions.times import seconds_between, timestamp_literal
from loadwright.operators.audit import RUN_KEY_COLUMNS, summarize_runs
from loadwright.operators.ordering import get_latest_per_key
from loadwright.operators.routing import Route, branches
from loadwright.plans import AS_OF
from loadwright.plans.audit.runs import SERVICE_LEVEL_SECONDS
from loadwright.sources.tables import read_table
from loadwright.sources.versioned import VersionedTable
from loadwright.workspace import resolve_output_folder

CHANNEL_ROUTES = (
    {"name": "task_failed", "condition": {"sql": "failed > 0"}, "branches": ["pager"]},
    {
        "name": "unsuccessful",
        "condition": {"field": "success", "value": False},
        "branches": ["email", "chat"],
    },
    {
        "name": "late",
        "condition": {"field": "sla_missed", "value": True},
        "branches": ["chat"],
    },
)
SUBJECT = "{dag_id} {verdict}: run {run_id}"
BODY = """\
{succeeded} of {tasks} tasks succeeded and {failed} failed.
Seconds taken: {elapsed_seconds:.0f}
Latest error: {error_message}"""


def run_notifications(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    routes: Sequence[Mapping[str, Any]] = CHANNEL_ROUTES,
    subject: str = SUBJECT,
    body: str = BODY,
    service_level_seconds: float = SERVICE_LEVEL_SECONDS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build one notification per routed channel for each run that failed or missed its SLA.

    An unfinished run is skipped unless it has exceeded the SLA at ``as_of``, in which case it is reported as overdue.
    Route conditions and templates can reference the run summary columns, ``verdict`` and the run's latest
    ``error_message``. Messages are appended to the ``outbox`` table, which is returned and is consumed by the email
    and chat gateways. Messages are deduplicated by run, channel and subject, so reruns are idempotent.
    """
    outbox = VersionedTable(
        spark, f"{resolve_output_folder(spark, output, 'run_notifications')}/outbox"
    )
    events = read_table(spark, tables, "audit_events")
    errors = events.where(col("error_message").isNotNull()).select(
        *RUN_KEY_COLUMNS, "event_ts", "error_message"
    )
    has_ended = bool_or(col("event_type").isin("JOB_END", "JOB_SUCCESS", "JOB_FAILURE"))
    is_overdue = ~has_ended & (
        seconds_between(F.min("event_ts"), timestamp_literal(as_of))
        > service_level_seconds
    )
    eligible_runs = (
        events.groupBy(*RUN_KEY_COLUMNS)
        .agg(has_ended.alias("ended"), is_overdue.alias("overdue"))
        .where("ended OR overdue")
    )
    status_text = (
        when(col("overdue"), "is overdue")
        .when(~col("success"), "did not succeed")
        .when(col("sla_missed"), "was late")
        .otherwise("succeeded")
    )
    runs = (
        summarize_runs(events, service_level_seconds)
        .join(eligible_runs, RUN_KEY_COLUMNS)
        .join(
            get_latest_per_key(errors, RUN_KEY_COLUMNS, ["event_ts", "error_message"]),
            RUN_KEY_COLUMNS,
            "left",
        )
        .withColumns(
            {"verdict": status_text, "sla_missed": col("sla_missed") | col("overdue")}
        )
    )
    messages = runs.select(
        *RUN_KEY_COLUMNS,
        explode(branches([Route(**route) for route in routes], "multiple")).alias(
            "channel"
        ),
        render_template(subject, runs.schema).alias("subject"),
        render_template(body, runs.schema).alias("body"),
    )
    existing_messages = outbox.read()
    if existing_messages is not None:
        messages = messages.join(
            existing_messages, [*RUN_KEY_COLUMNS, "channel", "subject"], "left_anti"
        )
    return outbox.append(messages)
