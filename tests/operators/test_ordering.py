"""Test quantiles, row numbering and sampling against NumPy and sorted-list references."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from loadwright.operators import ordering, profile
from loadwright.operators.quantiles import approximate_quantiles, exact_quantiles
from loadwright.operators.sampling import systematic_sample
from tests.support import assert_rows, frame, settings

FRACTIONS = {"least": 0.0, "tenth": 0.1, "median": 0.5, "p99": 0.99, "greatest": 1.0}


@pytest.mark.parametrize("max_sorted_values", [1, 200_000])
def test_exact_quantiles(spark, max_sorted_values):
    rng = np.random.default_rng(4)
    groups = {
        None: rng.normal(0, 1e6, 3000),
        "one bucket": 4e9 + rng.permutation(20_000),
        "neighbours": np.append(1 + np.arange(50) * 2.0**-52, [1.001, 1.002]),
        "mostly zero": np.append(np.zeros(900) * -1, rng.exponential(1, 100) - 1),
        "extremes": np.array([-1e300, -5e-324, 5e-324, 1e300]),
        "single": np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("single", math.nan), ("single", math.inf), ("no value", None)]
    quantiles_df = exact_quantiles(
        frame(spark, "name string, value double", *rows),
        ["name"],
        "value",
        FRACTIONS,
        max_sorted_values,
    )
    quantiles = {row.name: row[1:] for row in quantiles_df.collect()}
    assert set(quantiles) == set(groups)
    for name, values in groups.items():
        np.testing.assert_allclose(
            quantiles[name],
            np.quantile(values, list(FRACTIONS.values())),
            rtol=5e-16,
            atol=1e-320,
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = np.random.default_rng(5).permutation(5000).tolist()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.with_row_number(
            frame(spark, "key bigint", *zip(keys)), [desc("key")], "number"
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert_rows(numbered_df, [(key, 4999 - key) for key in keys])


@pytest.mark.parametrize(("size", "positions"), [(3, [0, 3, 7]), (20, list(range(11)))])
def test_systematic_sample(spark, size, positions):
    assert_rows(
        systematic_sample(spark.range(100, 111), ["id"], size),
        [(100 + index, index) for index in positions],
    )


def test_top_values_break_ties_by_value(spark):
    df = frame(spark, "value string", *zip(["b", "b", "a", "a", "c", None, None, None]))
    assert [tuple(row) for row in ordering.top_values(df, "value", 2).collect()] == [
        ("a", 2),
        ("b", 2),
    ]


def test_basic_profile_handles_edge_case_columns(spark):
    df = frame(
        spark,
        "`a.b` double, value boolean, nested array<string>",
        (0.0, True, ["a, b"]),
        (-0.0, None, ["a", "b"]),
        (math.nan, True, None),
        (None, False, ["a", "b"]),
    )
    assert_rows(
        profile.basic_profile(df),
        [
            ("a.b", 4, 2, 0.5, 1, 0.25, None, None, None),
            ("value", 4, 1, 0.25, 2, 0.5, 2, 1, 2 / 3),
            ("nested", 4, 1, 0.25, 2, 0.5, None, None, None),
        ],
    )
    assert profile.basic_profile(df, ["value", "absent"]).count() == 1
    assert profile.summarize_dataset(df, ["value", "absent"]) == {
        "rows": 4,
        "columns": 3,
        "columns_profiled": 1,
    }


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts_df = spark.range(1000, numPartitions=4).withColumn(
        "amount", nullif(col("id") % 7, lit(3))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = ordering.with_exclusive_running_total(
            amounts_df, [desc("id")], "amount", "before"
        ).select("id", "before")
    assert_rows(
        totals_df,
        [
            (n, sum(m % 7 for m in range(n + 1, 1000) if m % 7 != 3))
            for n in range(1000)
        ],
    )


def test_approximate_quantiles_meet_error_bound_on_skewed_partitions(spark):
    df = spark.range(200_000, numPartitions=9).where("id < 100000 OR id % 50 = 0")
    actual = approximate_quantiles(
        df, {"id": col("id").cast("double")}, [0.25, 0.5, 0.99], 0.001
    ).first()
    assert actual[:4] == ("id", 102_000, 0, 199_950)
    ranks = [
        value if value < 100_000 else 100_000 + (value - 100_000) / 50
        for value in actual.quantiles
    ]
    assert ranks == pytest.approx([25_500, 51_000, 100_980], abs=103)
