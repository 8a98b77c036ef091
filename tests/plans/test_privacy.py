"""Test that tokens are deterministic, unique and reversible, and that the key is never written to the output."""

import re

import pytest

from loadwright.errors import ConfigurationError
from loadwright.operators.protection import KEY_ENV_VAR
from loadwright.plans import get_all_jobs, privacy
from tests.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    assert_rows,
    data_files,
    read_json,
)


@pytest.fixture
def contacts(made, sample):
    texts = [*EDGE_CASE_TEXTS, "a", "a1", "-", "éß٣", "ǅ𝐀"]
    made.add("crm_contacts", sample.rows("crm_contacts"))
    columns = ("ssn", "card", "phone", "email")
    made.add(
        "crm_contacts",
        [
            dict.fromkeys(columns, t) | {"contact_id": -i, "customer_id": i}
            for i, t in enumerate(texts)
        ],
    )
    return made


def symbols(value):
    return len(re.findall("[a-zA-Z0-9]", value or ""))


def assert_tokens_reversible_and_unique(rows, tables, columns):
    expected = [
        (row["contact_id"], name, row[name])
        for row in tables.rows("crm_contacts")
        for name in columns
    ]
    assert_rows(
        [(row.contact_id, row.column_name, row.restored) for row in rows], expected
    )
    for name in columns:
        pairs = {(row.restored, row.token) for row in rows if row.column_name == name}
        assert (
            len(pairs)
            == len({value for value, _ in pairs})
            == len({token for _, token in pairs})
        )


def test_column_protection(spark, contacts, out, protection_key):
    columns = ("ssn", "card", "phone")
    rows = privacy.column_protection(spark, contacts.path, str(out)).collect()
    assert_tokens_reversible_and_unique(rows, contacts, columns)
    assert all(
        row.encrypted == (symbols(row.restored) >= 2) == (row.token != row.restored)
        for row in rows
    )
    encrypted_count = sum(row.encrypted for row in rows)
    assert read_json(out / "report.json") == {
        "protected_columns": 3,
        "changed_values": encrypted_count,
    }
    source_df = spark.read.parquet(f"{contacts.path}/crm_contacts.parquet")
    assert_rows(
        spark.read.parquet(f"{out}/protected").drop(*columns), source_df.drop(*columns)
    )
    assert not any(protection_key in file.read_bytes() for file in data_files(out))


def test_format_preserving_protection(spark, contacts):
    rows = privacy.format_preserving_protection(spark, contacts.path).collect()
    assert_tokens_reversible_and_unique(rows, contacts, ("ssn", "card", "email"))
    for row in rows:
        shape = row.restored and re.sub(
            "[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", row.restored))
        )
        assert row.shape == shape and (
            symbols(row.restored) >= 2 or row.token == row.restored
        )

    # Tokenize with a second key. Both keys are dummy test values.
    alt_key_rows = privacy.format_preserving_protection(
        spark, contacts.path, key=b"another made-up key"
    ).collect()
    alt_key_tokens = {
        (row.column_name, row.restored): row.token for row in alt_key_rows
    }
    tokens = {
        (row.column_name, row.restored): row.token
        for row in rows
        if symbols(row.restored) >= 6
    }
    token_differs = [
        token not in (col_value[1], alt_key_tokens[col_value])
        for col_value, token in tokens.items()
    ]
    assert sum(token_differs) >= 0.99 * len(token_differs)


@pytest.mark.parametrize(
    "job", [privacy.masked_contact_export, privacy.protection_coverage_report]
)
def test_edge_case_values_match_reference_sql(spark, contacts, job):
    assert_equals_sql(job(spark, contacts.path), contacts, get_all_jobs(job))


def test_missing_or_short_key_is_rejected(spark, small, monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR)
    with pytest.raises(ConfigurationError, match=KEY_ENV_VAR):
        privacy.column_protection(spark, small.path)
    with pytest.raises(ConfigurationError, match="16 bytes"):
        privacy.column_protection(spark, small.path, key=b"short")
