"""Data quality rules. Null and NaN are both treated as missing.

Each rule defines its metrics as Spark expressions; ``suite.run_suite`` decides how to compute them.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    isnan,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError
from loadwright.functions.columns import (
    FLOATING_TYPES,
    column,
    is_missing,
    is_true,
    sum_or_zero,
)
from loadwright.functions.predicates import Condition, compile_condition
from loadwright.functions.text import is_full_match
from loadwright.functions.times import hours_between, timestamp_literal, utc_now
from loadwright.operators.orphans import ForeignKey, build_orphan_report

logger = logging.getLogger(__name__)

COLUMN_DETAILS_SCHEMA = "struct<violations: map<string, bigint>, absent: array<string>>"


def outcome(
    passed: Column,
    violations: Column | None = None,
    observed: Column | None = None,
    details: Column | None = None,
) -> Column:
    """Build a rule's result struct. ``observed`` is the metric checked, and defaults to the violation count."""
    return struct(
        lit(violations).cast("bigint").alias("violations"),
        lit(violations if observed is None else observed)
        .cast("double")
        .alias("observed"),
        is_true(passed).alias("passed"),
        lit(details).cast("string").alias("details"),
    )


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a named data quality check on a table."""

    name: str
    rule_type: ClassVar[str]

    @abstractmethod
    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return a single-row DataFrame whose only column is the rule's ``outcome``."""


@dataclass(frozen=True)
class AggregateRule(Rule):
    """A rule evaluated with plain aggregates, so any number of these rules can share one scan."""

    @abstractmethod
    def aggregate(self, schema: StructType) -> Column:
        """Return the rule's ``outcome`` as an aggregate expression over the table."""

    def evaluate(self, df: DataFrame) -> DataFrame:
        return df.agg(self.aggregate(df.schema))


@dataclass(frozen=True)
class RowRule(AggregateRule):
    """A rule evaluated independently on each row. ``tolerance`` is the maximum ratio of violations to rows."""

    tolerance: float = field(default=0.0, kw_only=True)

    @abstractmethod
    def violations(self, schema: StructType) -> Column:
        """Return the number of violations in each row."""

    def passes(self, violation_count: Column, row_count: Column) -> Column:
        """Return whether the violation rate is within the tolerance."""
        return (violation_count == 0) | (
            try_divide(violation_count, row_count) <= self.tolerance
        )

    def aggregate(self, schema: StructType) -> Column:
        violation_count = sum_or_zero(self.violations(schema))
        return outcome(self.passes(violation_count, count("*")), violation_count)


class MultiColumnMixin:
    """Mixin for rules whose ``columns`` is one name or several. Details are JSON matching ``COLUMN_DETAILS_SCHEMA``."""

    def __post_init__(self) -> None:
        names = (
            (self.columns,)
            if isinstance(self.columns, str)
            else tuple(dict.fromkeys(self.columns))
        )
        object.__setattr__(self, "columns", names)

    def details(
        self, schema: StructType, count_violations: Callable[[str], Column]
    ) -> Column:
        """Return JSON with the ``violations`` per existing column and the names of any ``absent`` columns."""
        existing_columns = [name for name in self.columns if name in schema.names]
        counts = create_map(
            *(
                expr
                for name in existing_columns
                for expr in (lit(name), count_violations(name))
            )
        )
        missing_columns = lit(
            [name for name in self.columns if name not in existing_columns]
        )
        return to_json(struct(counts, missing_columns).cast(COLUMN_DETAILS_SCHEMA))

    def gap_details(self, schema: StructType) -> Column:
        """Return ``details`` with the number of missing values per column."""
        return self.details(schema, lambda name: count_if(is_missing(schema[name])))


@dataclass(frozen=True)
class NotNull(MultiColumnMixin, RowRule):
    """Check that ``columns`` have no missing values. Columns not in the table are skipped."""

    columns: str | Sequence[str]
    rule_type = "not_null"

    def violations(self, schema: StructType) -> Column:
        if missing_columns := [
            name for name in self.columns if name not in schema.names
        ]:
            logger.warning(
                "rule %s skips the absent columns %s", self.name, missing_columns
            )
        return _count_true(
            is_missing(schema[name])
            for name in self.columns
            if name not in missing_columns
        )

    def aggregate(self, schema: StructType) -> Column:
        return super().aggregate(schema).withField("details", self.gap_details(schema))


@dataclass(frozen=True)
class Range(RowRule):
    """Check values against the optional, inclusive bounds ``min_value`` and ``max_value``. Missing values pass."""

    column: str
    min_value: Any = None
    max_value: Any = None
    rule_type = "range"

    def violations(self, schema: StructType) -> Column:
        value = _nan_to_null(schema, self.column)
        return _count_true(
            [
                value < _bound_literal(self.min_value),
                value > _bound_literal(self.max_value),
            ]
        )


@dataclass(frozen=True)
class Pattern(RowRule):
    """Check that values match a Java regex at the start, or in full if ``whole`` is set. Missing values fail.

    As in Python, character classes are Unicode-aware and LF is the only line terminator.
    """

    column: str
    pattern: str
    whole: bool = False
    rule_type = "pattern"

    def violations(self, schema: StructType) -> Column:
        text = _nan_to_null(schema, self.column).cast("string")
        regex = f"(?Ud:{self.pattern})"
        matches = (
            is_full_match(text, regex) if self.whole else text.rlike(rf"\A{regex}")
        )
        return _count_true([~is_true(matches)])


@dataclass(frozen=True)
class Forbidden(RowRule):
    """Check that no row matches ``condition``. Rows where it evaluates to null pass."""

    condition: Condition
    rule_type = "forbidden"

    def violations(self, schema: StructType) -> Column:
        return _count_true([compile_condition(self.condition)])


@dataclass(frozen=True)
class Completeness(MultiColumnMixin, AggregateRule):
    """Check that the average fill rate of ``columns`` is at least ``threshold``. Missing columns count as all null."""

    columns: str | Sequence[str]
    threshold: float = 0.95
    rule_type = "completeness"

    def aggregate(self, schema: StructType) -> Column:
        missing_flags = [
            is_missing(schema[name]) if name in schema.names else lit(True)
            for name in self.columns
        ]
        missing_count = sum_or_zero(_count_true(missing_flags))
        total_count = count("*") * len(self.columns)
        fill_rate = try_divide(total_count - missing_count, total_count)
        return outcome(
            fill_rate >= self.threshold,
            missing_count,
            fill_rate,
            self.gap_details(schema),
        )


@dataclass(frozen=True)
class Freshness(AggregateRule):
    """Check that the latest timestamp in ``column`` is at most ``max_age_hours`` before ``as_of`` (default: now)."""

    column: str
    max_age_hours: float = 24
    as_of: datetime | None = None
    rule_type = "freshness"

    def aggregate(self, schema: StructType) -> Column:
        latest = F.max(_nan_to_null(schema, self.column).cast("timestamp_ntz"))
        age_hours = hours_between(latest, timestamp_literal(self.as_of or utc_now()))
        return outcome(
            age_hours <= self.max_age_hours, observed=age_hours, details=latest
        )


@dataclass(frozen=True)
class Custom(AggregateRule):
    """Check that an aggregate SQL expression, such as ``avg(amount) BETWEEN 10 AND 100``, is true."""

    expression: str
    rule_type = "custom"

    def aggregate(self, schema: StructType) -> Column:
        return outcome(F.expr(self.expression))


@dataclass(frozen=True)
class Function(Rule):
    """Validate with ``check``, which returns a truth value or a mapping with ``passed`` and ``violations``."""

    check: Callable[[DataFrame], Any]
    rule_type = "function"

    def evaluate(self, df: DataFrame) -> DataFrame:
        result = self.check(df)
        result = result if isinstance(result, Mapping) else {"passed": result}
        return df.sparkSession.range(1).select(
            outcome(lit(bool(result["passed"])), lit(result.get("violations")))
        )


@dataclass(frozen=True)
class Unique(MultiColumnMixin, Rule):
    """Check that ``columns`` form a unique key. Missing values compare equal; each extra row per key is a violation."""

    columns: str | Sequence[str]
    rule_type = "unique"

    def key(self, schema: StructType) -> list[Column]:
        """Return the column expressions that form the unique key."""
        return [_nan_to_null(schema, name).alias(name) for name in self.columns]

    def passes(self, violation_count: Column, row_count: Column) -> Column:
        """Return whether there are no duplicates, regardless of the row count."""
        return violation_count == 0

    def evaluate(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(self.key(df.schema)).agg(count("*").alias("_rows"))
        duplicate_count = sum_or_zero(col("_rows") - 1)
        details = self.details(df.schema, lambda _: duplicate_count)
        return counts_df.agg(
            outcome(
                self.passes(duplicate_count, F.sum("_rows")),
                duplicate_count,
                details=details,
            )
        )


@dataclass(frozen=True)
class Referential(Rule):
    """Check that every value of ``column`` exists in ``parent_column`` of ``parent`` (default: the same table).

    Each distinct orphan key counts as one violation, and the details list the smallest few as examples.
    """

    column: str
    parent_column: str
    parent: DataFrame | None = None
    rule_type = "referential"

    def evaluate(self, df: DataFrame) -> DataFrame:
        parent_df = df if self.parent is None else self.parent
        child_df = df.select(_nan_to_null(df.schema, self.column).alias(self.column))
        report_df = build_orphan_report(
            [
                ForeignKey(
                    self.name, child_df, self.column, parent_df, self.parent_column
                )
            ]
        )
        return report_df.select(
            outcome(col("passed"), col("orphan_count"), details=to_json("examples"))
        )


@dataclass(frozen=True)
class Invalid(Rule):
    """Placeholder for an invalid rule spec, so it fails in isolation like any other rule that raises an error."""

    reason: str
    rule_type = "invalid"

    def evaluate(self, df: DataFrame) -> DataFrame:
        raise ConfigurationError(self.reason)


RULE_TYPES = {
    rule.rule_type: rule
    for rule in (
        NotNull,
        Range,
        Pattern,
        Forbidden,
        Completeness,
        Freshness,
        Custom,
        Function,
        Unique,
        Referential,
    )
}

# Alternative field names used by existing rule files.
_FIELD_ALIASES = {
    "child_column": "column",
    "timestamp_column": "column",
    "function": "check",
}


def rules_from_specs(
    specs: Iterable[Mapping[str, Any]],
    parents: Mapping[str, DataFrame] | None = None,
    as_of: datetime | None = None,
) -> list[Rule]:
    """Build rules from mappings of ``name``, ``type`` and rule-specific fields, as loaded from YAML or JSON.

    A referential rule's ``parent`` is a key in ``parents``. Freshness is evaluated relative to ``as_of``.
    """
    rules: list[Rule] = []
    for index, spec in enumerate(specs, 1):
        settings = {
            "name": f"rule_{index}",
            **{_FIELD_ALIASES.get(name, name): value for name, value in spec.items()},
        }
        try:
            rules.append(_rule_from_spec(settings, parents or {}, as_of))
        except (KeyError, TypeError) as error:
            rules.append(
                Invalid(
                    settings["name"], f"cannot build a rule from {dict(spec)}: {error}"
                )
            )
    return rules


def _rule_from_spec(
    settings: dict[str, Any], parents: Mapping[str, DataFrame], as_of: datetime | None
) -> Rule:
    rule_type = str(settings.pop("type")).lower()
    if rule_type == "consistency":
        rule_type = settings.pop("consistency_type", Referential.rule_type)
    if rule_type == Custom.rule_type and callable(settings.get("check")):
        rule_type = Function.rule_type
    if rule_type == Freshness.rule_type:
        settings.setdefault("as_of", as_of)
    if "parent" in settings:
        settings["parent"] = parents[settings["parent"]]
    return RULE_TYPES[rule_type](**settings)


def _nan_to_null(schema: StructType, name: str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    if name not in schema.names:
        raise ConfigurationError(f"the table has no column {name!r}")
    value = column(name)
    return (
        when(~isnan(value), value)
        if isinstance(schema[name].dataType, FLOATING_TYPES)
        else value
    )


def _bound_literal(value: Any) -> Column:
    return timestamp_literal(value) if isinstance(value, datetime) else lit(value)


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
