"""Jobs that inspect, export, decode and publish topic messages."""

from loadwright.plans.topics.exports import (
    topic_bounded_run,
    topic_catch_up_runs,
    topic_export_to_files,
)
from loadwright.plans.topics.inspection import (
    topic_metadata,
    topic_schema_distribution,
    topic_schema_lookup,
    topic_schema_sample_check,
    topic_schema_versions,
)
from loadwright.plans.topics.policy_changes import (
    message_publish,
    topic_avro_to_table,
    topic_policy_merge,
)

__all__ = [
    "message_publish",
    "topic_avro_to_table",
    "topic_bounded_run",
    "topic_catch_up_runs",
    "topic_export_to_files",
    "topic_metadata",
    "topic_policy_merge",
    "topic_schema_distribution",
    "topic_schema_lookup",
    "topic_schema_sample_check",
    "topic_schema_versions",
]
