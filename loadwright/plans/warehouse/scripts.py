"""Run SQL scripts against the input tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.catalog import get_or_create_database
from loadwright.sources.sql_script import run_script
from loadwright.sources.tables import read_table
from loadwright.workspace import resolve_output_folder

ORDER_SUMMARY_SCRIPT = """
    DROP TABLE IF EXISTS $database.${staging_table:-staged_orders};

    CREATE TABLE $database.${staging_table:-staged_orders} USING parquet AS
    SELECT o_custkey, o_orderdate, o_totalprice
    FROM $orders
    WHERE o_orderdate >= CAST(:since AS TIMESTAMP_NTZ) AND o_orderpriority <> :skip;

    -- Summing per customer and month first keeps one busy customer from skewing the join.
    WITH monthly AS (
      SELECT o_custkey, trunc(CAST(o_orderdate AS DATE), 'MONTH') AS order_month,
             count(*) AS orders, sum(o_totalprice) AS total_price
      FROM $database.${staging_table:-staged_orders}
      GROUP BY ALL
    )
    SELECT c.c_mktsegment AS segment, m.order_month, sum(m.orders) AS orders, count(m.o_custkey) AS customers,
           sum(m.total_price) AS total_price
    FROM monthly AS m LEFT JOIN $customer AS c ON c.c_custkey = m.o_custkey
    GROUP BY ALL;
"""

# The "skip" value deliberately resembles SQL injection; parameter binding treats it as a plain literal.
ORDER_SUMMARY_PARAMETERS = {"since": "1997-01-01", "skip": "x';--"}


def sql_script_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    script: str = ORDER_SUMMARY_SCRIPT,
    inputs: Sequence[str] = ("orders", "customer"),
    variables: Mapping[str, str] | None = None,
    parameters: Mapping[str, Any] = ORDER_SUMMARY_PARAMETERS,
) -> DataFrame:
    """Run a SQL script and return its last result.

    The default script stages recent orders and aggregates them by market segment and month. A script can
    reference each table in ``inputs`` through a variable of the same name and create tables in ``$database``.
    """
    database = get_or_create_database(
        spark, resolve_output_folder(spark, output, "sql_script_run")
    )
    views = {name: f"{database}_{name}" for name in inputs}
    for name, view in views.items():
        read_table(spark, tables, name).createOrReplaceTempView(view)
    try:
        return run_script(
            spark,
            script,
            {"database": database, **views, **(variables or {})},
            parameters,
        )[-1]
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
