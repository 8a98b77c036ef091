"""Export tables and query results to files."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators.frames import union_all
from loadwright.plans import AS_OF
from loadwright.session import run_concurrently
from loadwright.sources.catalog import get_or_create_database
from loadwright.sources.datasets import read_dataset, write_dataset
from loadwright.sources.landing import export_query_result
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

ACTIVE_POLICIES_QUERY = """
    SELECT p.policy_id, p.policy_number, p.company_name, p.gross_written_premium,
           coalesce(e.endorsements, 0) AS endorsements
    FROM {policies} AS p
    LEFT JOIN (SELECT policy_id, count(*) AS endorsements FROM {endorsements} GROUP BY policy_id) AS e
      ON e.policy_id = p.policy_id
    WHERE p.policy_status = 'ACTIVE'
"""
CONTACT_COLUMNS = (
    "contact_id",
    "last_name",
    "note",
    "age",
    "balance",
    "opted_in",
    "created_at",
)
COMPRESSION_BY_FORMAT = {"csv": "bzip2", "json": "bzip2", "parquet": None}


def query_to_delimited_extract(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    table: str | None = None,
    separator: str = "|",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite a table with active policies and their endorsement counts, then export it as delimited text.

    The previous export is moved to ``landing/archive``. The returned DataFrame reads from the new export.
    """
    output = resolve_output_folder(spark, output, "query_to_delimited_extract")
    active_policies_df = spark.sql(
        ACTIVE_POLICIES_QUERY,
        policies=read_table(spark, tables, "policy_history"),
        endorsements=read_table(spark, tables, "policy_endorsements"),
    )
    table = table or f"{get_or_create_database(spark, output)}.active_policies"
    return export_query_result(
        active_policies_df, table, f"{output}/landing", as_of, separator
    )


def multi_format_export(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = CONTACT_COLUMNS,
    formats: Mapping[str, str | None] = COMPRESSION_BY_FORMAT,
) -> DataFrame:
    """Export contacts in each format with its compression codec, then read back and union the exports."""
    output = resolve_output_folder(spark, output, "multi_format_export")
    contacts_df = read_table(spark, tables, "crm_contacts").select(*columns)

    def export_and_read_back(file_format: str, compression: str | None) -> DataFrame:
        path = f"{output}/{file_format}"
        write_dataset(
            contacts_df, path, file_format, mode="replace", compression=compression
        )
        exported_df = read_dataset(spark, path, file_format, contacts_df.schema)
        return exported_df.select(lit(file_format).alias("file_format"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(export_and_read_back, *spec) for spec in formats.items()]
        )
    )
