"""Tests for text cleaning, escaping and chunking. Inputs are synthetic and deliberately malformed."""

import csv
import io
import itertools
import random

import pytest
from pyspark.sql.functions import col, transform

from loadwright.errors import ConfigurationError
from loadwright.functions import csv_text, error_messages, identifiers, text
from tests.support import EDGE_CASE_TEXTS, evaluate


def all_strings(alphabet, max_length):
    return [
        "".join(letters)
        for size in range(max_length + 1)
        for letters in itertools.product(alphabet, repeat=size)
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.strip_control, {None: "", "a\x00\x1f\t\r\n\x7fé": "a\t\r\n\x7fé"}),
        (text.ascii_printable, {None: "", "a\x00\t\r\n\x7fé🚚~": "a\t\r\n~"}),
        (
            text.strip_white_space,
            {None: None, "\u00a0\t a b\u3000\n": "a b", "\u200ba": "\u200ba"},
        ),
        (text.is_blank, {"": True, "\u00a0\t": True, " a": False, None: None}),
        (text.ascii_upper, {"straße é": "STRAßE é"}),
        (identifiers.mask, {"Ab-9 É漢٣ǅ𝐀": "Xx-n XxnxX", "": "", None: None}),
        (
            error_messages.error_code,
            {"Error Code: ; Error Code:\n E_1-2": "E_1", "error code: A": None},
        ),
        (
            error_messages.error_type,
            {"Invalid DUPLICATE": "DUPLICATE_VALUE", "": "UNKNOWN"},
        ),
        (
            lambda reply: text.extract_fenced_block(reply, "json"),
            {
                "a```json1```b```c": "1```b",
                "```json1": "1",
                "```\n1```": "```\n1```",
                "```json````": "`",
            },
        ),
    ],
)
def test_text_functions_return_expected_values(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


def test_phone_hash_ignores_formatting(spark):
    phones = ["(555) 000-0000", "+1 555 000 0000", "555 000 000", "n/a", None]
    national, international, short, *invalid = evaluate(
        spark, identifiers.hash_phone, phones
    )
    assert national == international != short and invalid == [None, None]


def test_line_break_escaping_round_trips(spark):
    texts = all_strings(["\\", "n", "r", "\n", "\r", "x5c"], 4) + EDGE_CASE_TEXTS
    escaped = evaluate(spark, text.escape_line_breaks, texts)
    assert not any(set(line or "") & set("\r\n") for line in escaped)
    assert evaluate(spark, text.unescape_line_breaks, escaped) == texts


def test_invalid_utf8_replacement_matches_python(spark):
    byte_values = [
        b"a",
        b"\x80",
        b"\xa0",
        b"\xc0",
        b"\xc3",
        b"\xe0",
        b"\xed",
        b"\xf0",
        b"\xf4",
        b"\x90",
        b"\xff",
    ]
    values = [b"".join(parts) for parts in itertools.product(byte_values, repeat=4)]
    assert evaluate(spark, text.utf8_text, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_chunking_matches_greedy_reference(spark):
    def reference_chunks(remaining):
        while len(remaining) > 4:
            end = max(
                (end for end in range(2, 5) if remaining[end - 1] in " \n"), default=4
            )
            yield remaining[:end]
            remaining = remaining[end:]
        yield from filter(None, [remaining])

    texts = all_strings("a🚚\n", 8)
    assert evaluate(spark, lambda value: text.chunks(value, 2, 4), texts) == [
        list(reference_chunks(s)) for s in texts
    ]
    with pytest.raises(ConfigurationError):
        text.chunks(col("value"), 5, 4)


def test_csv_text_parses_python_csv_writer_output(spark):
    rng = random.Random(1)
    fields = all_strings('a,"\r\n ', 3)
    expected = []
    texts = []
    for _ in range(300):
        rows = [
            rng.choices(fields, k=rng.randint(1, 4)) for _ in range(rng.randint(0, 4))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(rows)
        expected.append(rows)
        texts.append(buffer.getvalue())
    parsed = evaluate(
        spark,
        lambda content: transform(
            csv_text.split_records(content), csv_text.split_fields
        ),
        texts,
    )
    assert parsed == expected
