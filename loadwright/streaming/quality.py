"""Streaming data quality checks with per-period results that are independent of micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from loadwright.errors import CheckFailed, ConfigurationError
from loadwright.operators.frames import union_all
from loadwright.operators.rules import RowRule, Rule, Unique
from loadwright.streaming.batches import BatchPartitionedDataset, run_available


def monitor_quality(
    stream: DataFrame,
    rules: Sequence[Rule],
    period: Column,
    folder: str,
    threshold: float = 0.95,
    stop_below_threshold: bool = False,
) -> DataFrame:
    """Write each micro-batch's rule results and return the totals by ``period`` and ``rule_name``.

    Only rules whose violation counts are additive across batches are supported: row rules and uniqueness rules,
    which store the keys seen in each period. ``period_passed`` is true when the rule pass rate is at least
    ``threshold``. With ``stop_below_threshold``, a batch below it fails the stream after its results are written.
    """
    if unsupported_rules := [
        rule.name for rule in rules if not isinstance(rule, (RowRule, Unique))
    ]:
        raise ConfigurationError(
            f"these rules cannot be checked batch by batch: {unsupported_rules}"
        )
    spark = stream.sparkSession
    rows = stream.withColumn("period", period)
    results = BatchPartitionedDataset(
        spark,
        f"{folder}/results",
        _evaluate_rule_totals(_count_rule_violations(rows, rules), rules).schema,
    )
    key_stores = {
        rule.name: BatchPartitionedDataset(
            spark, f"{folder}/keys/{rule.name}", _keys(rows, rule).schema
        )
        for rule in rules
        if isinstance(rule, Unique)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = [_count_rule_violations(batch_df, rules)]
        for rule in rules:
            if isinstance(rule, Unique):
                new_keys = _write_new_keys(
                    _keys(batch_df, rule), key_stores[rule.name], batch_id
                )
                adjustment_cols = lit(rule.name).alias("rule_name"), lit(-1).alias(
                    "violations"
                )
                counts.append(new_keys.select("period", *adjustment_cols))
        batch_results = results.write(
            _evaluate_rule_totals(union_all(counts), rules), batch_id
        )
        if stop_below_threshold:
            pass_rate = (
                _evaluate_rule_totals(batch_results, rules, by_period=False)
                .agg(avg(col("passed").cast("int")))
                .first()[0]
            )
            if pass_rate is not None and pass_rate < threshold:
                raise CheckFailed(
                    f"batch {batch_id} passed {pass_rate:.0%} of its rules, below {threshold:.0%}"
                )

    run_available(rows, folder, process_batch)
    pass_rate = avg(col("passed").cast("int")).over(Window.partitionBy("period"))
    return _evaluate_rule_totals(results.read(), rules).withColumn(
        "period_passed", pass_rate >= threshold
    )


def _count_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations by period and rule.

    Uniqueness rules initially count every row as a violation; each key's first occurrence is subtracted later.
    """
    violation_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            (
                count("*")
                if isinstance(rule, Unique)
                else F.sum(rule.violations(rows.schema))
            ).alias("violations"),
        )
        for rule in rules
    ]
    period_counts = rows.groupBy("period").agg(
        count("*").alias("total_count"), array(*violation_counts).alias("found")
    )
    return period_counts.select("period", "total_count", inline("found"))


def _keys(rows: DataFrame, rule: Unique) -> DataFrame:
    return rows.select("period", struct(*rule.key(rows.schema)).alias("key"))


def _write_new_keys(
    keys: DataFrame, key_store: BatchPartitionedDataset, batch_id: int
) -> DataFrame:
    new_keys = keys.distinct()
    if batch_id:
        # Filter on the batch's period range so that Parquet statistics can skip files outside it.
        min_period, max_period = keys.agg(F.min("period"), F.max("period")).first()
        existing_keys = key_store.read(before=batch_id).where(
            col("period").between(min_period, max_period) | col("period").isNull()
        )
        join_condition = new_keys["period"].eqNullSafe(existing_keys["period"]) & (
            new_keys["key"] == existing_keys["key"]
        )
        new_keys = new_keys.join(existing_keys, join_condition, "left_anti")
    return key_store.write(new_keys, batch_id)


def _evaluate_rule_totals(
    counts: DataFrame, rules: Sequence[Rule], by_period: bool = True
) -> DataFrame:
    totals = counts.groupBy(*(["period"] if by_period else []), "rule_name").agg(
        F.sum("total_count").alias("total_count"),
        F.sum("violations").alias("violations"),
    )
    count_cols = col("violations"), col("total_count")
    passed_exprs = [
        when(col("rule_name") == rule.name, rule.passes(*count_cols)) for rule in rules
    ]
    return totals.withColumn("passed", coalesce(*passed_exprs))
