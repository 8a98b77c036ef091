"""Warehouse SQL script and export jobs."""

from loadwright.plans.warehouse.exports import (
    multi_format_export,
    query_to_delimited_extract,
)
from loadwright.plans.warehouse.scripts import sql_script_run

__all__ = ["multi_format_export", "query_to_delimited_extract", "sql_script_run"]
