"""Policy samples for manual review."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.sampling import random_sample, systematic_sample
from loadwright.sources.tables import read_table

SAMPLE_COLUMNS = ("policy_id", "policy_number", "policy_status", "created_date")


def quality_sample(
    spark: SparkSession,
    tables: str,
    *,
    fraction: float = 0.1,
    max_rows: int | None = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Return a random sample of policies that is deterministic for a given seed."""
    policies = read_table(spark, tables, "policy_history").select(*SAMPLE_COLUMNS)
    return random_sample(policies, ["policy_id"], fraction, max_rows, seed)


def policy_stepped_sample(
    spark: SparkSession, tables: str, *, size: int = 100
) -> DataFrame:
    """Return a systematic sample of policies in creation order, so that it spans the full history."""
    policies = read_table(spark, tables, "policy_history").select(*SAMPLE_COLUMNS)
    return systematic_sample(policies, ["created_date", "policy_id"], size)
