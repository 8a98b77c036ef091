"""Extract the error code, field name and error type from load error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from loadwright.functions.text import null_if_empty

# Maps keywords to error types, in order of precedence.
ERROR_TYPES = {
    "duplicate": "DUPLICATE_VALUE",
    "required": "REQUIRED_FIELD",
    "invalid": "INVALID_VALUE",
}
UNKNOWN_ERROR_TYPE = "UNKNOWN"


def error_code(message: Column) -> Column:
    """Extract the code after ``Error Code:``, or null if absent."""
    return null_if_empty(regexp_extract(message, r"Error Code:\s*(\w+)", 1))


def extract_error_field(message: Column) -> Column:
    """Extract the field name after ``Field:``, or null if absent."""
    return null_if_empty(regexp_extract(message, r"Field:\s*(\w+)", 1))


def error_type(message: Column) -> Column:
    """Classify a message by the first ``ERROR_TYPES`` keyword that matches (case-insensitive), or as ``UNKNOWN``."""
    type_exprs = [
        when(message.rlike(f"(?i){keyword}"), name)
        for keyword, name in ERROR_TYPES.items()
    ]
    return coalesce(*type_exprs, lit(UNKNOWN_ERROR_TYPE))
