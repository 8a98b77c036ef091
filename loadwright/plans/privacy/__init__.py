"""Encryption and masking of personal data."""

from loadwright.plans.privacy.contacts import (
    column_protection,
    format_preserving_protection,
    masked_contact_export,
    protection_coverage_report,
)

__all__ = [
    "column_protection",
    "format_preserving_protection",
    "masked_contact_export",
    "protection_coverage_report",
]
