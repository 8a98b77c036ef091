"""Structured Streaming jobs."""

from loadwright.plans.streams.continuous import (
    stream_audit_fanout,
    stream_contact_upsert,
    stream_feed_readiness,
    stream_message_processing,
    stream_quality_monitor,
)

__all__ = [
    "stream_audit_fanout",
    "stream_contact_upsert",
    "stream_feed_readiness",
    "stream_message_processing",
    "stream_quality_monitor",
]
