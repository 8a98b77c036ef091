"""Helpers for filtering policies and enriching them with lookups and endorsements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from loadwright.functions.times import timestamp_literal
from loadwright.operators.joins import broadcast_if_small, join_lookups
from loadwright.operators.ordering import concat_in_order

RUN_DATE = date(2024, 1, 1)
CURRENT_STATUSES = ("ACTIVE", "PENDING_RENEWAL", "EXPIRED")

# Maps each lookup table to (join key in the policy table, output column for the lookup name).
LOOKUPS = {
    "policy_types": ("policy_type_id", "policy_type"),
    "brokers": ("broker_id", "broker_name"),
    "underwriters": ("underwriter_id", "underwriter"),
    "products": ("product_id", "product"),
}


def filter_current_policies(policies: DataFrame, since: date) -> DataFrame:
    """Return the policies in a current status that were created on or after ``since``."""
    is_recent = col("created_date") >= timestamp_literal(since)
    return policies.where(is_recent & col("policy_status").isin(*CURRENT_STATUSES))


def get_lookup_table(lookups: DataFrame, table: str) -> DataFrame:
    """Return one lookup table, with its columns renamed according to ``LOOKUPS``."""
    join_key, name_column = LOOKUPS[table]
    lookup_df = lookups.where(col("lookup_table") == table)
    return lookup_df.select(
        col("lookup_id").alias(join_key), col("lookup_name").alias(name_column)
    )


def with_lookup_names(
    policies: DataFrame, lookups: DataFrame, *tables: str
) -> DataFrame:
    """Add name columns from the given lookup tables; unmatched IDs yield null."""
    hinted_lookups = broadcast_if_small(lookups)
    return join_lookups(
        policies,
        {
            LOOKUPS[table][0]: get_lookup_table(hinted_lookups, table)
            for table in tables
        },
    )


def with_endorsements(policies: DataFrame, endorsements: DataFrame) -> DataFrame:
    """Add ``endorsements``: each policy's descriptions concatenated in endorsement ID order, or ``"None"``."""
    matched_df = endorsements.join(
        policies.select("policy_id"), "policy_id", "left_semi"
    )
    descriptions_df = concat_in_order(
        matched_df, ["policy_id"], "endorsement_description", "endorsement_id", "; "
    )
    joined_df = policies.join(descriptions_df, "policy_id", "left")
    return joined_df.select(
        *policies.columns,
        coalesce("endorsement_description", lit("None")).alias("endorsements")
    )
