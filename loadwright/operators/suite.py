"""Run data quality rules as a table-level suite, or per row to quarantine invalid rows."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    size,
    struct,
    when,
)

from loadwright.errors import CheckFailed, ConfigurationError, describe_error
from loadwright.functions.columns import matching_condition_names
from loadwright.operators.frames import evaluate_once, union_all
from loadwright.operators.rules import AggregateRule, RowRule, Rule, outcome
from loadwright.workspace import checkpoint

logger = logging.getLogger(__name__)


def run_suite(
    df: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.95,
    fail_on_error: bool = False,
) -> DataFrame:
    """Eagerly evaluate ``rules`` and return one row per rule, or no rows if ``df`` is empty.

    The rule-level columns are ``rule_name``, ``rule_type``, ``violations``, ``observed``, ``passed``, ``details``
    and ``error``. The suite-level columns are ``total_count``, ``pass_rate`` and ``suite_passed``, which is true if
    the pass rate is at least ``threshold``. With ``fail_on_error``, a failed suite raises ``CheckFailed``.

    All aggregate rules share a single scan. A rule that cannot be evaluated is reported as failed with its error and
    does not affect the others: if the batched query fails, the rules are rerun individually to isolate the failure.
    """
    if not rules:
        raise ConfigurationError("a suite needs at least one rule")
    try:
        results = checkpoint(
            _summarize_results(_evaluate_rules_batched(df, rules), threshold)
        )
    except (PySparkException, Py4JJavaError) as error:
        logger.warning("running the rules one by one after %s", describe_error(error))
        rule_dfs = [_evaluate_single_rule(df, rule, now=True) for rule in rules]
        results = checkpoint(
            _summarize_results(
                [df.agg(count("*").alias("total_count")), *rule_dfs], threshold
            )
        )

    if fail_on_error and (
        failures := results.where(~col("suite_passed") & ~col("passed")).collect()
    ):
        names = ", ".join(sorted(row.rule_name for row in failures))
        raise CheckFailed(
            f"pass rate {failures[0].pass_rate:.2f} is below {threshold}; failed rules: {names}"
        )
    return results


def with_failed_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add ``failed_rules`` (the names of the rules each row violates) and ``destination``.

    The destination is ``clean`` or ``quarantine``.
    """
    if non_row_rules := [rule.name for rule in rules if not isinstance(rule, RowRule)]:
        raise ConfigurationError(
            f"these rules cannot assess a single row: {non_row_rules}"
        )
    failed_rules = matching_condition_names(
        {rule.name: rule.violations(df.schema) > 0 for rule in rules}
    )
    destination = when(size("failed_rules") == 0, "clean").otherwise("quarantine")
    return evaluate_once(df, failed_rules=failed_rules).withColumn(
        "destination", destination
    )


def _build_result(rule: Rule, rule_outcome: Column, error: str | None = None) -> Column:
    return struct(
        lit(rule.name).alias("rule_name"),
        lit(rule.rule_type).alias("rule_type"),
        rule_outcome.alias("outcome"),
        lit(error).cast("string").alias("error"),
    )


def _build_error_result(rule: Rule, error: Exception) -> Column:
    return _build_result(rule, outcome(lit(False)), describe_error(error))


def _evaluate_rules_batched(df: DataFrame, rules: Sequence[Rule]) -> list[DataFrame]:
    agg_exprs, non_aggregate_dfs = [], []
    for rule in rules:
        if not isinstance(rule, AggregateRule):
            non_aggregate_dfs.append(_evaluate_single_rule(df, rule, now=False))
            continue
        try:
            agg_exprs.append(_build_result(rule, rule.aggregate(df.schema)))
        except Exception as error:
            agg_exprs.append(_build_error_result(rule, error))
    result_columns = [array(*agg_exprs).alias("results")] if agg_exprs else []
    return [
        df.agg(count("*").alias("total_count"), *result_columns),
        *non_aggregate_dfs,
    ]


def _evaluate_single_rule(df: DataFrame, rule: Rule, now: bool) -> DataFrame:
    try:
        result = (
            rule.evaluate(df)
            .toDF("found")
            .select(array(_build_result(rule, col("found"))).alias("results"))
        )
        return checkpoint(result) if now else result
    except Exception as error:
        return df.sparkSession.range(1).select(
            array(_build_error_result(rule, error)).alias("results")
        )


def _summarize_results(result_dfs: Sequence[DataFrame], threshold: float) -> DataFrame:
    combined_df = union_all(result_dfs).agg(
        flatten(collect_list("results")).alias("results"),
        F.max("total_count").alias("total_count"),
    )
    passed = col("results.outcome.passed")
    pass_rate = size(array_remove(passed, False)) / size(passed)
    summary_df = combined_df.where(col("total_count") > 0).select(
        inline("results"),
        "total_count",
        pass_rate.alias("pass_rate"),
        (pass_rate >= threshold).alias("suite_passed"),
    )
    return summary_df.select(
        "rule_name",
        "rule_type",
        "outcome.*",
        "error",
        "total_count",
        "pass_rate",
        "suite_passed",
    )
