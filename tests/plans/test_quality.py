"""Test that estimates and samples stay within tolerance and that data quality checks can fail a load."""

import math

import numpy as np
import pytest

from loadwright.errors import CheckFailed
from loadwright.plans import quality
from tests.support import Tables, assert_rows


@pytest.fixture(scope="module")
def large(data_dir):
    return Tables(data_dir / "sf0.1")


def assert_distinct_estimates(spark, tables):
    policies = tables.rows("policy_history")
    estimates = quality.profile_approx_distinct(spark, tables.path).collect()
    assert [row.column_name for row in estimates] == list(policies[0])
    for row in estimates:
        values = [
            policy[row.column_name]
            for policy in policies
            if policy[row.column_name] is not None
        ]
        assert (row.total_rows, row.null_count) == (
            len(policies),
            len(policies) - len(values),
        )
        assert abs(row.unique_estimate - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )
        assert bool(values) <= row.unique_estimate <= len(values)


def test_profile_approx_distinct(spark, large, made):
    assert_distinct_estimates(spark, large)
    made.add(
        "policy_history", [{"policy_id": i, "policy_number": ""} for i in range(3)]
    )
    assert_distinct_estimates(spark, made)


def test_profile_approx_quartiles(spark, sample, made):
    made.add("lineitem", [{**row, "l_tax": None} for row in sample.rows("lineitem")])
    made.add("lineitem", [{"l_quantity": math.nan, "l_tax": math.nan}])
    line_items = made.rows("lineitem")
    profile = {
        row.column_name: row
        for row in quality.profile_approx_quartiles(spark, made.path).collect()
    }
    assert profile.pop("l_tax")[1:] == (0, None, None, None, None, None)
    assert list(profile) == ["l_quantity", "l_extendedprice", "l_discount"]
    for name, row in profile.items():
        values = np.array([item[name] for item in line_items], float)
        values = values[~np.isnan(values)]
        assert row[1:4] == (len(values), values.min(), values.max())
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_quality_sample(spark, large, made):
    policies = large.rows("policy_history")
    sampled_rows = quality.quality_sample(spark, large.path).collect()
    assert abs(len(sampled_rows) - len(policies) / 10) <= 1.5 * math.sqrt(len(policies))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert set(sampled_rows) <= {
        tuple(policy[name] for name in sampled_rows[0].asDict()) for policy in policies
    }

    capped_rows = quality.quality_sample(spark, large.path, max_rows=900).collect()
    assert len(capped_rows) == 900 and set(capped_rows) <= set(sampled_rows)
    for name in ("policy_id", "created_date"):
        median = sorted(policy[name] for policy in policies)[len(policies) // 2]
        assert abs(
            np.mean([row[name] < median for row in capped_rows]) - 0.5
        ) <= 2.5 / math.sqrt(900)

    for start in range(3):
        made.add("policy_history", reversed(policies[start::3]))
    assert_rows(quality.quality_sample(spark, made.path, max_rows=900), capped_rows)


def test_quality_suite_supports_custom_sources_and_fail_on_error(spark, small):
    path = f"{small.path}/crm_contacts.parquet"
    baseline_df = quality.contact_quality_suite(spark, small.path)
    for source in (
        {"source_type": "parquet", "location": path},
        {"source_type": "sql", "location": f"FROM parquet.`{path}`"},
    ):
        assert_rows(
            quality.contact_quality_suite(spark, "", source=source), baseline_df
        )
    with pytest.raises(CheckFailed, match="email_pattern"):
        quality.contact_quality_suite(spark, small.path, fail_on_error=True)


def test_report_includes_error_message_for_invalid_rule(spark, small, out):
    quality.policy_quality_suite(spark, small.path, str(out))
    assert "no column 'broker_commission'" in (out / "report.json").read_text()


def test_quarantine_max_reported_limits_only_error_report(spark, small, out):
    result_df = quality.policy_row_quarantine(
        spark, small.path, str(out), max_reported=2
    )
    clean_count = result_df.where("destination = 'clean'").count()
    assert result_df.count() - clean_count > 2
    assert (
        spark.read.parquet(f"{out}/policies/destination=clean").count() == clean_count
    )
    assert (
        spark.read.json(f"{out}/error_report").where("size(failed_rules) > 0").count()
        == 2
    )
    with pytest.raises(CheckFailed):
        quality.policy_row_quarantine(
            spark, small.path, continue_on_error=False, max_reported=0
        )


def test_table_checks_raise_on_failure_when_configured(spark, small):
    with pytest.raises(CheckFailed, match="account_number: missing"):
        quality.required_column_check(spark, small.path, fail_on_mismatch=True)
    with pytest.raises(CheckFailed, match="no_missing_ids"):
        quality.load_condition_checks(spark, small.path, stop_on_failure=True)
