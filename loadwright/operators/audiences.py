"""Compute deltas and upload records for advertising audience lists delivered as full snapshots.

Rows have a ``list_name`` and a ``snapshot_date``. No step shuffles all members of a list into one partition: windows
run over either a list's snapshot dates or the dates on which a single member appears.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    stack,
    when,
)

from loadwright.functions.columns import sum_or_zero
from loadwright.functions.identifiers import (
    hash_identifier,
    hash_phone,
    normalise_identifier,
)
from loadwright.operators.joins import lookup_side

SNAPSHOT_KEYS = ["list_name", "snapshot_date"]


def build_snapshot_calendar(members: DataFrame) -> DataFrame:
    """Return each snapshot with its list's ``previous_date`` and ``next_date``, and its ``age`` (0 for the latest)."""
    list_window = Window.partitionBy("list_name").orderBy(desc("snapshot_date"))
    calendar_columns = {
        "previous_date": lead("snapshot_date").over(list_window),
        "next_date": lag("snapshot_date").over(list_window),
        "age": row_number().over(list_window) - 1,
    }
    return lookup_side(
        members.select(*SNAPSHOT_KEYS).distinct().withColumns(calendar_columns)
    )


def get_current_members(members: DataFrame) -> DataFrame:
    """Return the rows of each list's latest snapshot."""
    latest_snapshots = lookup_side(
        members.groupBy("list_name").agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return members.join(latest_snapshots, SNAPSHOT_KEYS, "left_semi")


def compute_latest_delta(members: DataFrame, key_col: str) -> DataFrame:
    """Return rows whose key is in only one of their list's two latest snapshots, with ``change`` (add or remove)."""
    recent_members = members.join(
        build_snapshot_calendar(members).where(col("age") <= 1), SNAPSHOT_KEYS
    ).where(col(key_col).isNotNull())
    key_ages = recent_members.groupBy("list_name", key_col).agg(
        F.min("age").alias("age"), F.max("age").alias("_oldest")
    )
    changed_keys = lookup_side(
        key_ages.where(col("age") == col("_oldest")).drop("_oldest")
    )
    change_type = when(col("age") == 0, "add").otherwise("remove")
    changed_rows = recent_members.join(
        changed_keys, ["list_name", key_col, "age"], "left_semi"
    )
    return changed_rows.select(change_type.alias("change"), *members.columns)


def track_membership_changes(
    members: DataFrame, calendar: DataFrame, member_key: Column
) -> DataFrame:
    """Count ``rows`` per snapshot and ``member``, and flag whether it ``joins`` in that snapshot or ``leaves`` after."""
    row_counts = members.groupBy(*SNAPSHOT_KEYS, member_key.alias("member")).agg(
        count("*").alias("rows")
    )
    member_window = Window.partitionBy("list_name", "member").orderBy("snapshot_date")
    prev_seen_date = lag("snapshot_date").over(member_window)
    next_seen_date = lead("snapshot_date").over(member_window)
    change_flags = {
        "joins": prev_seen_date.isNull() | (prev_seen_date != col("previous_date")),
        "leaves": ~next_seen_date.eqNullSafe(col("next_date")),
    }
    return (
        row_counts.where(col("member").isNotNull())
        .join(calendar, SNAPSHOT_KEYS)
        .withColumns(change_flags)
    )


def compute_delta_history(members: DataFrame, key_col: str) -> DataFrame:
    """Count each snapshot's distinct ``keys``, and the keys and rows added and removed since the previous snapshot."""
    calendar = build_snapshot_calendar(members)
    joins = col("joins")
    leaves = col("leaves")
    rows = col("rows")
    # Union with the calendar so that snapshots with only null keys still appear in the output.
    memberships = track_membership_changes(members, calendar, col(key_col)).unionByName(
        calendar, allowMissingColumns=True
    )
    counts = memberships.groupBy(*SNAPSHOT_KEYS, "previous_date").agg(
        count("member").alias("keys"),
        count_if(joins).alias("new_keys"),
        sum_or_zero(when(joins, rows)).alias("add_rows"),
        count_if(leaves).alias("removed_keys"),
        sum_or_zero(when(leaves, rows)).alias("remove_rows"),
    )
    # Shift removal counts to the next snapshot, the first one in which those members are absent.
    list_window = Window.partitionBy("list_name").orderBy("snapshot_date")
    return counts.withColumns(
        {
            name: lag(name, default=0).over(list_window)
            for name in ("removed_keys", "remove_rows")
        }
    )


def build_sync_operations(members: DataFrame, email_col: str) -> DataFrame:
    """Build operations per ``hashed_email``: CREATE for a list's first snapshot, ADD and REMOVE for later ones."""
    memberships = track_membership_changes(
        members, build_snapshot_calendar(members), normalise_identifier(col(email_col))
    )
    add_job_type = when(col("previous_date").isNull(), "CREATE").otherwise("ADD")
    operations = stack(
        lit(2),
        "snapshot_date",
        when(col("joins"), add_job_type),
        "next_date",
        when(col("leaves"), "REMOVE"),
    )
    changes = memberships.select(
        "list_name", "member", operations.alias("snapshot_date", "job_type")
    )
    hashed_email = sha2("member", 256).alias("hashed_email")
    return changes.where(col("job_type").isNotNull()).select(
        *SNAPSHOT_KEYS, hashed_email, "job_type"
    )


def build_match_records(members: DataFrame) -> DataFrame:
    """Build match records for an advertising platform: hashed identifiers, plaintext country and postal code."""
    return members.select(
        "list_name",
        hash_identifier(col("email")).alias("hashed_email"),
        hash_phone(col("phone")).alias("hashed_phone"),
        hash_identifier(col("first_name")).alias("hashed_first_name"),
        hash_identifier(col("last_name")).alias("hashed_last_name"),
        "country_code",
        "postal_code",
    )
