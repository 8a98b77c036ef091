"""Shuffle large numbers of small records between corpus shards as batched messages.

With one row per fingerprint, row overhead would be several times the payload. Instead, all records from a source group
(``sender``) to a destination group (``address``) are batched into one message: a single row of array columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadwright.llm.arrays import to_list_array, run_start_mask


def message_schema(**columns: str) -> str:
    """Return the DDL schema for messages whose records have the given columns and types."""
    return ", ".join(
        [
            "address int",
            "sender int",
            *(f"{name} array<{dtype}>" for name, dtype in columns.items()),
        ]
    )


def pack(
    sender: int, addresses: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Batch records into one message per destination address."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(addresses[order]))
    offsets = np.append(starts, len(order))
    header = {
        "address": addresses[order[starts]].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    return pa.table(
        header
        | {
            name: to_list_array(values.take(order), offsets)
            for name, values in columns.items()
        }
    )


def unpack(messages: pa.Table, column: str) -> np.ndarray:
    """Flatten a numeric message column into an array with one value per record."""
    return pc.list_flatten(messages[column]).to_numpy()


def get_sender_ids(messages: pa.Table, column: str) -> np.ndarray:
    """Return the sender id of each record in ``column``."""
    return np.repeat(
        messages["sender"].to_numpy(),
        pc.list_value_length(messages[column]).fill_null(0).to_numpy(),
    )


COUNT_MESSAGE_SCHEMA = message_schema(key="int", count="int")

_MAX_COUNT = 2**31 - 1


def to_count_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Convert 64-bit hashes to count keys made of a bucket id and the low 32 bits of the hash.

    Colliding hashes are counted together, so totals may be overestimated but never underestimated.
    """
    bucket_ids = ((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
    return _pack_key(bucket_ids.view(np.int64), hashes.astype(np.uint32))


def get_key_buckets(keys: np.ndarray) -> np.ndarray:
    """Return the bucket id of each key produced by ``to_count_keys``."""
    return keys >> 32


def tally(shard_id: int, keys: np.ndarray) -> pa.Table:
    """Pre-aggregate a shard's key counts into one message per bucket. Even a hot key emits one record per shard."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    return pack(
        shard_id,
        get_key_buckets(unique_keys),
        key=unique_keys.astype(np.int32),
        count=counts.astype(np.int32),
    )


def aggregate_duplicate_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts and return messages giving each shard the global counts of its duplicated keys."""

    def aggregate_bucket(group_key: tuple, messages: pa.Table) -> pa.Table:
        keys = unpack(messages, "key")
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.minimum(
            np.bincount(codes, unpack(messages, "count")), _MAX_COUNT
        ).astype(np.int32)[codes]
        duplicate_idx = np.flatnonzero(totals > 1)
        return pack(
            group_key[0].as_py(),
            get_sender_ids(messages, "key")[duplicate_idx],
            key=keys[duplicate_idx],
            count=totals[duplicate_idx],
        )

    return partial_counts.groupBy("address").applyInArrow(
        aggregate_bucket, COUNT_MESSAGE_SCHEMA
    )


def lookup_global_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Look up each key's global count in a shard's ``aggregate_duplicate_counts`` messages, defaulting to 1."""
    duplicate_keys = _pack_key(
        get_sender_ids(messages, "key").astype(np.int64),
        unpack(messages, "key").view(np.uint32),
    )
    match_idx = (
        pc.index_in(keys, pa.array(duplicate_keys))
        .fill_null(len(duplicate_keys))
        .to_numpy()
    )
    return np.append(unpack(messages, "count"), np.int32(1))[match_idx]


def _pack_key(bucket_ids: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    return (bucket_ids << 32) | low_bits
