"""Test per-item callbacks and transform chains on the platform tables."""

import re
from decimal import Decimal

from loadwright.plans import control, get_all_jobs
from tests.support import assert_equals_sql, assert_rows


def test_for_each_territory(spark, sample, made):
    made.add("policy_history", sample.rows("policy_history"))
    made.add(
        "policy_history",
        [
            {"coverage_territory": code}
            for code in ("", "US\n", "ÉU", "ZZZ", "US", "🚚", "￮")
        ],
    )
    policies = made.rows("policy_history")
    territories = sorted(
        {policy["coverage_territory"] for policy in policies},
        key=lambda code: (code is not None, code),
    )
    expected = []
    for index, code in enumerate(territories):
        premiums = [
            policy["gross_written_premium"] or 0
            for policy in policies
            if policy["coverage_territory"] == code
        ]
        if re.fullmatch("[A-Z]+", code or ""):
            expected.append(
                (
                    index,
                    code,
                    "success",
                    len(premiums),
                    sum(premiums, Decimal("0.00")),
                    False,
                )
            )
        else:
            expected.append((index, code, "failed", None, None, True))
    results = control.for_each_territory(spark, made.path).collect()
    assert_rows([(*row[:-1], bool(row.error)) for row in results], expected)


def test_transform_chain_evaluates_conditions_on_previous_step_output(spark, made):
    contacts = [("a", "1", "de"), ("b", None, None), (None, "2", None)]
    made.add(
        "crm_contacts",
        [
            dict(zip(("email", "fax", "country_code"), c), contact_id=n)
            for n, c in enumerate(contacts)
        ],
    )
    job = control.registered_transform_chain
    assert_rows(
        job(spark, made.path), [(0, "a", "de", ["drop_null_email", "require_fax"])]
    )
    assert_equals_sql(job(spark, made.path), made, get_all_jobs(job))
