"""Branching, looping and conditional steps applied to rows rather than scheduler tasks."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright.operators.callbacks import ItemFunction, Measure, for_each_item
from loadwright.operators.routing import Route, branches
from loadwright.operators.transforms import TransformRegistry
from loadwright.plans.control.contact_transforms import CONTACT_TRANSFORMS
from loadwright.sources.tables import read_table

POLICY_ROUTES = (
    {
        "name": "large_premium",
        "condition": {
            "field": "gross_written_premium",
            "operator": "greater_than",
            "value": 50_000,
        },
        "branches": ["review", "reinsure"],
    },
    {
        "name": "foreign",
        "condition": {
            "field": "coverage_territory",
            "operator": "not_equals",
            "value": "US",
        },
        "branches": ["review"],
    },
    {
        "name": "marine",
        "condition": {
            "all": [
                {"field": "company_name", "operator": "contains", "value": "Marine"},
                {"field": "policy_end_date", "operator": "not_null"},
            ]
        },
        "branches": ["marine"],
    },
    {
        "name": "entered_after_hours",
        "condition": {
            "any": [
                {"field": "created_date", "operator": "weekend"},
                {"not": {"field": "created_date", "operator": "business_hours"}},
            ]
        },
        "branches": ["after_hours"],
    },
)
TERRITORY_MEASURES = {
    "policies": "count(*)",
    "gross_premium": "sum(gross_written_premium)",
}
CLEANING_CHAIN = (
    {"name": "drop_null_email"},
    {"name": "upper_country", "when": "count(*) >= 100"},
    {"name": "require_fax", "when": "count(fax) > 0"},
    {"name": "fill_country", "when": "count_if(country_code IS NULL) > 0"},
)


def row_routing(
    spark: SparkSession,
    tables: str,
    *,
    routes: Sequence[Mapping[str, Any]] = POLICY_ROUTES,
    default: Sequence[str] = ("standard",),
) -> DataFrame:
    """Return each policy's branches under the ``single``, ``multiple`` and ``all`` routing modes."""
    rules = [Route(**route) for route in routes]
    route_columns = [
        branches(rules, mode, default).alias(f"{mode}_routes")
        for mode in ("single", "multiple", "all")
    ]
    return read_table(spark, tables, "policy_history").select(
        "policy_id", *route_columns
    )


def territory_totals(
    territory: str | None, measured: Mapping[str, Any]
) -> dict[str, Any]:
    """Return a territory's policy count and gross premium. Its code must contain only uppercase letters."""
    if territory is None or not re.fullmatch("[A-Z]+", territory):
        raise ValueError(f"{territory!r} is no territory code")
    return {
        "policies": measured["policies"],
        "gross_premium": measured["gross_premium"] or 0,
    }


def for_each_territory(
    spark: SparkSession,
    tables: str,
    *,
    function: ItemFunction = territory_totals,
    measures: Mapping[str, Measure] = TERRITORY_MEASURES,
    result_schema: str = "policies bigint, gross_premium decimal(28,2)",
    fail_fast: bool = False,
    fail_on_empty: bool = False,
) -> DataFrame:
    """Call ``function`` once per territory with its aggregated ``measures``, isolating failures by default."""
    policies = read_table(spark, tables, "policy_history")
    return for_each_item(
        policies,
        "coverage_territory",
        measures,
        function,
        result_schema,
        fail_fast,
        fail_on_empty,
    )


def registered_transform_chain(
    spark: SparkSession,
    tables: str,
    *,
    chain: Sequence[Mapping[str, str]] = CLEANING_CHAIN,
    registry: TransformRegistry = CONTACT_TRANSFORMS,
) -> DataFrame:
    """Clean contacts with a chain of registered transforms, skipping any whose table-level condition is not met."""
    contacts, applied = registry.run_chain(
        read_table(spark, tables, "crm_contacts"), chain
    )
    return contacts.select(
        "contact_id",
        "email",
        "country_code",
        lit(applied).cast("array<string>").alias("applied"),
    )
