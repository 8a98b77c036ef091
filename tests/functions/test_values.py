"""Tests for the number, time, JSON, path and template functions."""

import fnmatch
import hashlib
import math
import random
import struct
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from loadwright.errors import ConfigurationError
from loadwright.functions import binary, json_values, numbers, paths, times
from loadwright.functions.templates import render_template
from tests.support import evaluate, frame, parse_strict_json


def test_plain_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(2)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [rng.uniform(-1e4, 1e4) for _ in range(3000)] + [
        2.0**power for power in range(-1074, 1024)
    ]
    values = [value for value in values if math.isfinite(value)] + [
        1e23,
        2e23,
        426.1,
        1e7,
        1e-4,
        123456789.25,
    ]
    texts = [format(Decimal(repr(value)), "f") for value in values]
    assert evaluate(spark, numbers.plain_decimal_text, values, "double") == [
        s if "." in s else f"{s}.0" for s in texts
    ]


def test_strftime_matches_python_across_dst_transition(spark):
    pattern = "%a %A %d %b %B %y, day %j: %Y-%m-%d %H:%M:%S or %I %p, 100%%"
    timestamps = [
        datetime(2024, 3, 10, 0, 7, 8, 999_999) + timedelta(hours=hours)
        for hours in range(25)
    ]
    formatted = evaluate(
        spark,
        lambda ts: times.strftime(ts, pattern),
        [*timestamps, None],
        "timestamp_ntz",
    )
    assert formatted == [*(ts.strftime(pattern) for ts in timestamps), None]
    with pytest.raises(ConfigurationError):
        times.strftime(col("moment"), "%Q")


def test_time_arithmetic_ignores_session_timezone(spark):
    start = times.timestamp_literal(
        datetime(2024, 3, 10, 2, tzinfo=timezone(timedelta(hours=2)))
    )
    hours = evaluate(
        spark,
        lambda end: times.hours_between(start, end),
        [datetime(2024, 3, 10, 4, 30)],
        "timestamp_ntz",
    )
    assert hours == [4.5]
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 0, 1999),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    assert evaluate(spark, times.epoch_millis, timestamps, "timestamp_ntz") == [1, -1]


def test_parse_json_accepts_only_strictly_valid_json(spark):
    # Synthetic JSON, most of it deliberately malformed.
    texts = [
        None,
        "",
        " ",
        "1",
        "null",
        ' {"a": [1]}\n',
        '{"a": 1, "a": 2}',
        "{} x",
        "{}]",
        "{}{}",
        "1,2",
        "1],[2",
    ]
    texts += [
        "[1",
        '"a',
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        '"\t"',
        "\ufeff{}",
        "/* c */ 1",
    ]
    texts += [
        "{1: 2}",
        "{12 : 2}",
        "1,0",
        "1.",
        "-",
        "+1",
        "1e",
        "-0.0e-7",
        "1e999",
        "9" * 2000,
    ]
    texts += ['"\\x"', '"\\""', '["a\\"]']
    texts += [
        '{"a": ' * 500 + "1" + "}" * 500,
        "[1 2]",
        '"a" "b"',
        "tru",
        "[null, true]",
        '"\\u12"',
        "1, 0] [",
    ]
    parsed = evaluate(
        spark, lambda text: json_values.parse_json(text).isNotNull(), texts
    )
    assert parsed == [parse_strict_json(text) is not ValueError for text in texts]


@pytest.mark.parametrize(
    ("path", "text", "integer"),
    [
        ("a b.c[1][0]", None, 7),
        ("a b.c[0]", "7", None),
        ("a b.c[2]", None, None),
        ("a b.C[0]", None, None),
        ("f", None, None),
    ],
)
def test_json_path_extraction_does_not_coerce_types(spark, path, text, integer):
    def extract_string_and_integer(value):
        document = json_values.parse_json(value)
        return F.struct(
            json_values.json_string(document, path),
            json_values.json_integer(document, path),
        )

    assert evaluate(
        spark, extract_string_and_integer, ['{"a b": {"c": ["7", [7]]}, "f": 7.0}']
    ) == [(text, integer)]


def test_glob_results_match_fnmatch(spark):
    keys = [
        "a.csv",
        "a.CSV",
        "x/a.csv",
        "a_csv",
        "a%.csv",
        "b.csv\n",
        "a\\b",
        "[",
        "a\nb.csv",
        "^",
        "",
    ]
    globs = [
        "*",
        "*.csv",
        "a_*",
        "a%*",
        "a\\b",
        "?.csv",
        "[ab].*",
        "[!a]*",
        "[",
        "[^]",
        "*/*",
        "[a-c]?b*",
    ]
    matches = evaluate(
        spark,
        lambda key: array(*(paths.matches_glob(key, glob) for glob in globs)),
        keys,
    )
    assert matches == [
        [fnmatch.fnmatchcase(key, glob) for glob in globs] for key in keys
    ]


def test_date_tokens_inside_words_are_not_wildcards(spark):
    cases = {
        "f/1/summary_20240101.csv": True,
        "f/1/2/summary_.csv": True,
        "f/1/suXary_1.csv": False,
        "f/1/summaryX1.csv": False,
    }
    matches = evaluate(
        spark,
        lambda key: paths.matches_template(key, "f/{day}/summary_YYYYmmDD.csv"),
        list(cases),
    )
    assert matches == list(cases.values())


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256"])
def test_checksums(spark, algorithm):
    digests = evaluate(
        spark, lambda body: binary.checksum(body, algorithm), [b"", None], "binary"
    )
    assert digests == [hashlib.new(algorithm).hexdigest(), None]


def test_templates_format_by_type_and_render_nulls_as_empty(spark):
    df = frame(
        spark,
        "name string, amount decimal(18,2), day date",
        ("a\r\nb", Decimal("-1234.5"), date(2024, 2, 1)),
        [None] * 3,
    )
    template = "{{{name}}} {amount:$,.2f} {amount:.1f} {day} {day:%d.%m.}"
    rendered = [
        text for (text,) in df.select(render_template(template, df.schema)).collect()
    ]
    assert rendered == ["{a  b} $-1,234.50 -1234.5 2024-02-01 01.02.", "{}    "]
    for invalid_template in ("{nme}", "{amount:>10}"):
        with pytest.raises(ConfigurationError):
            render_template(invalid_template, df.schema)
