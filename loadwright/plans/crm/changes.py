"""Apply pending change records to the contacts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from loadwright.operators.change_log import ChangeLog
from loadwright.operators.merge import upsert_by_external_id
from loadwright.session import run_concurrently
from loadwright.sources.datasets import store
from loadwright.sources.filesystem import write_report
from loadwright.sources.tables import read_table
from loadwright.sources.versioned import VersionedTable
from loadwright.workspace import resolve_output_folder

CONTACT_LOG = ChangeLog(
    key="contact_id",
    sequence="load_seq",
    operation="load_op",
    columns=("first_name", "last_name", "email", "phone"),
)


def crm_change_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Tell for every change record whether it succeeds. The failed ones lie in ``results/success=false``."""
    output = resolve_output_folder(spark, output, "crm_change_results")
    contacts = read_table(spark, tables, "crm_contacts")
    results = _store_results(
        contacts, read_table(spark, tables, "contact_loads"), output
    )
    return results.select("load_seq", "contact_id", "result", "success")


def crm_apply_changes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates, upserts and deletes in sequence and write a new version of the ``contacts`` table."""
    output = resolve_output_folder(spark, output, "crm_apply_changes")
    contacts = read_table(spark, tables, "crm_contacts")
    results = _store_results(
        contacts, read_table(spark, tables, "contact_loads"), output
    )
    merged = VersionedTable(spark, f"{output}/contacts").write(
        CONTACT_LOG.apply(contacts, results)
    )
    return merged.select("contact_id", *CONTACT_LOG.columns, "last_seq")


def crm_upsert_by_external_id(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    external_id: str | None = "customer_id",
    columns: Sequence[str] = ("last_name", "email", "phone"),
) -> DataFrame:
    """Upsert change records by external ID and write a new version of the ``contacts`` table.

    Records whose external ID is missing or matches multiple contacts are quarantined in ``set_aside``.
    """
    output = resolve_output_folder(spark, output, "crm_upsert_by_external_id")
    contacts = read_table(spark, tables, "crm_contacts")
    changes = read_table(spark, tables, "contact_loads")
    result = upsert_by_external_id(
        contacts, changes, external_id, CONTACT_LOG.sequence, columns
    )
    table = VersionedTable(spark, f"{output}/contacts")
    merged, _ = run_concurrently(
        spark,
        [
            lambda: table.write(result.merged),
            lambda: store(result.set_aside, f"{output}/set_aside"),
        ],
    )
    return merged.select("contact_id", external_id, *columns, "action")


def _store_results(contacts: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    metrics = Observation()
    observed = CONTACT_LOG.results(contacts, changes).observe(
        metrics,
        count_if("success").alias("successes"),
        count_if(~col("success")).alias("errors"),
    )
    results = store(observed, f"{output}/results", split_by="success")
    write_report(contacts.sparkSession, output, **metrics.get)
    return results
