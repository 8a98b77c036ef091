"""Deterministic sampling that returns the same rows regardless of row order, storage layout or recomputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

from loadwright.errors import ConfigurationError
from loadwright.operators.ordering import with_row_number

_SAMPLE_HASH_BITS = 53


def random_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    max_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample each key with probability ``fraction``, then downsample uniformly to at most ``max_rows`` rows.

    Sampling uses a hash of the key because ``DataFrame.sample`` depends on how the rows are partitioned.
    """
    if not 0 <= fraction <= 1:
        raise ConfigurationError("the fraction of a sample lies between 0 and 1")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _SAMPLE_HASH_BITS)
    sampled_df = df.where(key_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
    return (
        sampled_df
        if max_rows is None
        else sampled_df.orderBy(key_hash, *keys).limit(max_rows)
    )


def systematic_sample(
    df: DataFrame, order_by: Sequence[str], sample_size: int
) -> DataFrame:
    """Return ``sample_size`` evenly spaced rows in the given order, starting at the first, with their ``position``."""
    if sample_size < 1:
        raise ConfigurationError("a sample needs a size of at least 1")
    # The i-th sampled row is at floor(i * row_count / sample_size), so a position is selected if a multiple of the
    # row count falls in [position * sample_size, (position + 1) * sample_size).
    to_next_multiple = pmod(
        -col("position").cast("decimal(19,0)") * sample_size, lit(max(df.count(), 1))
    )
    return with_row_number(df, order_by, "position").where(
        to_next_multiple < sample_size
    )
