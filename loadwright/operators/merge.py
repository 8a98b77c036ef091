"""Key-based insert, update, upsert and delete operations that return new DataFrames. Null keys never match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import column
from loadwright.operators.joins import lookup_side, semi_join, anti_join_non_null_keys
from loadwright.operators.ordering import get_latest_per_key


def delete(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the ``target`` rows whose key is in ``changes``.

    Small key sets are broadcast to avoid shuffling the target.
    """
    _require_keys(keys)
    remaining = target.join(
        lookup_side(changes.select(*keys).distinct()), list(keys), "left_anti"
    )
    return remaining.select(*map(column, target.columns))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all ``target`` rows that match ``changes`` by key, and insert rows with new keys."""
    return delete(target, changes, keys).unionByName(changes, allowMissingColumns=True)


def insert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the ``changes`` whose key is not already in ``target``."""
    _require_keys(keys)
    return target.unionByName(
        anti_join_non_null_keys(changes, target, keys), allowMissingColumns=True
    )


def update(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all ``target`` rows that match ``changes`` by key, ignoring unmatched changes."""
    _require_keys(keys)
    return upsert(target, semi_join(changes, target, keys), keys)


@dataclass(frozen=True)
class ExternalIdUpsertResult:
    """The table after an upsert, with each row's ``action``, and the records that could not be applied."""

    merged: DataFrame
    set_aside: DataFrame


def upsert_by_external_id(
    target: DataFrame,
    records: DataFrame,
    key: str | None,
    sequence_column: str,
    columns: Sequence[str],
) -> ExternalIdUpsertResult:
    """Upsert ``columns`` by a key that may be null or duplicated in the target.

    For each key, only the record with the greatest ``sequence_column`` is used. It updates the single matching row,
    or is ``inserted`` if there is no match. If several rows match, they are left unchanged and marked ``ambiguous``,
    and the record is returned in ``set_aside``, along with any records that have a null key.
    """
    _require_keys([key] if key else [])
    records = records.select(key, sequence_column, *columns)
    has_key = col(key).isNotNull()
    match_count = col("_matches")
    key_counts = target.where(has_key).groupBy(key).agg(count("*").alias("_matches"))
    latest_df = get_latest_per_key(
        records.where(has_key), [key], [sequence_column]
    ).join(key_counts, key, "left")
    latest_df = lookup_side(
        latest_df.select(
            key, "_matches", struct(sequence_column, *columns).alias("_record")
        )
    )

    new_values = {
        name: when(match_count == 1, col("_record")[name]).otherwise(column(name))
        for name in columns
    }
    action = (
        when(match_count == 1, "updated")
        .when(match_count > 1, "ambiguous")
        .otherwise("unchanged")
    )
    existing_df = target.join(latest_df, key, "left").withColumns(
        {**new_values, "action": action}
    )
    unpacked_df = latest_df.select(key, "_matches", "_record.*")
    inserted_df = unpacked_df.where(match_count.isNull()).select(
        key, *columns, lit("inserted").alias("action")
    )

    missing_key_df = records.where(~has_key).withColumn("reason", lit("missing_key"))
    ambiguous_df = (
        unpacked_df.where(match_count > 1)
        .drop("_matches")
        .withColumn("reason", lit("ambiguous"))
    )
    return ExternalIdUpsertResult(
        merged=existing_df.select(*target.columns, "action").unionByName(
            inserted_df, allowMissingColumns=True
        ),
        set_aside=missing_key_df.unionByName(ambiguous_df),
    )


def _require_keys(keys: Sequence[str]) -> None:
    if not keys:
        raise ConfigurationError("a keyed change needs the name of its key column")
