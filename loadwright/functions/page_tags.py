"""Extract the heading, content type and sensitive data tags from Markdown pages."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from loadwright.functions.columns import any_of, matching_condition_names
from loadwright.functions.text import extract_first_group

# Patterns for personal (PII), payment card (PCI) and health (PHI) data. The email pattern matches only one character
# before the '@', which flags the same pages as matching the full address but runs in linear time on long words.
SECURITY_PATTERNS = {
    "PII": (r"[\w.-]@[\w.-]+\.[a-zA-Z]{2}", r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"),
    "PCI": (r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",),
    "PHI": (r"(?i)(?<![a-z])(?:patient|diagnosis)(?![a-z])",),
}


def heading(page: Column) -> Column:
    """Extract the text of the first top-level (``# ``) heading, or null if there is none."""
    return extract_first_group(page, r"(?md)^# (.*)")


def content_type(page: Column) -> Column:
    """Classify a page as ``table`` if any line starts and ends with ``|``, otherwise as ``text``."""
    return when(page.rlike(r"(?md)^\|(?:.*\|)?$"), "table").otherwise("text")


def detect_security_tags(page: Column) -> Column:
    """Return the sensitive data tags detected on the page, in the order PII, PCI, PHI."""
    return matching_condition_names(
        {
            tag: any_of(map(page.rlike, patterns))
            for tag, patterns in SECURITY_PATTERNS.items()
        }
    )
