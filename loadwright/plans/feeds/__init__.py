"""Ingest the daily feed of uploaded CSV and JSON files."""

from loadwright.plans.feeds.bulk_loads import (
    csv_bulk_load,
    csv_to_text_documents,
    csv_upload_validation,
    json_bulk_load,
)
from loadwright.plans.feeds.merge import validated_feed_merge

__all__ = [
    "csv_bulk_load",
    "csv_to_text_documents",
    "csv_upload_validation",
    "json_bulk_load",
    "validated_feed_merge",
]
