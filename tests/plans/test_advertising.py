"""Test audience and price edge cases and the output directory layout of the advertising jobs."""

import math
from datetime import date

import pytest

from loadwright.plans import advertising, get_all_jobs
from tests.support import assert_equals_sql, assert_rows, data_files


def snapshot(list_name, day, *emails):
    return [
        {
            "list_name": list_name,
            "snapshot_date": date(2024, 1, day),
            "email": email,
            "phone": email,
        }
        for email in emails
    ]


@pytest.fixture
def lists(made):
    """Add synthetic snapshots with removed and re-added members, email variants and path-unsafe list names."""
    made.add(
        "audience_members",
        snapshot("a/b", 1, "x@a.test", "x@a.test", "", "(555) 000-0000"),
    )
    made.add(
        "audience_members",
        snapshot("a/b", 2, None) + snapshot("a/b", 3, "x@a.test", "É@a.test"),
    )
    made.add(
        "audience_members",
        snapshot("a/b", 4, " X@A.test\t", "é@a.test", "é@a.test", " "),
    )
    made.add(
        "audience_members",
        snapshot("A/B", 9, "x@a.test")
        + snapshot("", 1, "y")
        + snapshot("é" * 300, 1, "y"),
    )
    return made


@pytest.mark.parametrize(
    "name", [name for name in advertising.__all__ if name.startswith("audience")]
)
def test_audience_jobs_match_sql_on_edge_cases(spark, lists, name):
    job = getattr(advertising, name)
    assert_equals_sql(job(spark, lists.path), lists, get_all_jobs(job))


def test_email_delta_writes_no_output_for_empty_change_type(spark, made, out):
    made.add("audience_members", snapshot("new", 1, "a", "a", "b", None))
    advertising.audience_email_delta(spark, made.path, str(out))
    assert {(file.parent.name, file.suffix) for file in data_files(out / "delta")} == {
        ("change=add", ".csv")
    }
    assert_rows(
        spark.read.json(f"{out}/counts").select(
            "list_name", "change", "emails", "rows"
        ),
        [("new", "add", 2, 3)],
    )


def test_uploads_are_written_and_counted_per_list(spark, lists, out):
    advertising.audience_match_upload(spark, lists.path, str(out))
    assert len({file.parent.name.lower() for file in data_files(out / "uploads")}) == 4
    assert dict(spark.read.json(f"{out}/counts").collect())["a/b"] == 4


def test_prices_convert_to_exact_micros(spark, made):
    micros_by_price = {
        900.1: 900_100_000,
        -5e-7: -1,
        2.5e-6: 3,
        9.2e12: 92 * 10**17,
        9.3e12: 0,
        math.inf: 0,
        math.nan: 0,
        None: 0,
    }
    made.add(
        "part",
        [
            {"p_partkey": n, "p_retailprice": price, "p_brand": ""}
            for n, price in enumerate(micros_by_price)
        ],
    )
    assets_df = advertising.ad_price_assets(spark, made.path).select(
        "asset_id", "amount_micros", "asset_set", "set_size"
    )
    assert_rows(
        assets_df,
        [
            (n, micros, "", len(micros_by_price))
            for n, micros in enumerate(micros_by_price.values())
        ],
    )
