"""Tests for Avro decoding, PDF extraction and ciphers. All data and keys are synthetic, and many inputs are malformed."""

import base64
import hashlib
import hmac
import json
import random
import struct
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from loadwright.functions import avro
from loadwright.functions.ciphers import FormatPreservingCipher, TokenCipher
from loadwright.functions.pdf import read_text_layer
from tests.formats import (
    avro_long,
    avro_string,
    build_pdf,
    read_flat_record,
    record_schema,
)
from tests.support import evaluate, frame

KEY = b"sixteen byte key"


def decode(spark, cases):
    def decode_case(case):
        return avro.decode_fields(case["record"], avro.field_types(case["schema"]))

    values = [{"record": record, "schema": schema} for record, schema in cases]
    return evaluate(
        spark, decode_case, values, "struct<record: binary, schema: string>"
    )


def test_avro_batch_decoding_matches_reference_decoder(spark):
    rng = random.Random(3)
    schemas = [
        record_schema(a="string", b="long", c="boolean"),
        record_schema(a="string", b="int", c=["null", "string"]),
        record_schema(a=["long", "null"]),
    ]
    cases = [
        (None, schemas[0]),
        (b"", schemas[0]),
        (b"\0" + b"\xff" * 9 + b"\x02", schemas[2]),
    ]
    for _ in range(6000):
        number = rng.getrandbits(rng.randint(1, 63)) * rng.choice([1, -1])
        record = bytearray(
            avro_string(rng.choice(["", "é", "abc" * 50])) + avro_long(number) + b"\0\0"
        )
        if rng.random() < 0.5:
            record[rng.randrange(-4, 2)] = rng.randrange(256)
        cases.append(
            (bytes(record[: rng.choice([999, 999, 3, -2])]), rng.choice(schemas))
        )

    expected = [read_flat_record(record, schema) for record, schema in cases]
    assert 1000 < expected.count(None) < 5000
    assert decode(spark, cases) == [
        row and [v if v is None else str(v) for v in row.values()] for row in expected
    ]


def test_decodes_all_avro_types(spark):
    point = {
        "type": "record",
        "name": "Point",
        "fields": [
            {"name": "on", "type": "boolean"},
            {"name": "next", "type": ["null", "Point"]},
        ],
    }
    schema = record_schema(
        ratio="float",
        amount="double",
        raw="bytes",
        code={"type": "fixed", "name": "Code", "size": 2},
        other="Code",
        level={"type": "enum", "name": "Level", "symbols": ["LOW", "HIGH"]},
        day={"type": "int", "logicalType": "date"},
        tags={"type": "array", "items": "string"},
        counts={"type": "map", "values": ["null", "long"]},
        point=point,
    )
    scalars = (
        struct.pack("<fd", 0.5, -1e300)
        + avro_string(b"\xff")
        + b"abcd"
        + avro_long(1)
        + avro_long(19_000)
    )
    tags = (
        avro_long(1)
        + avro_string('"a"')
        + avro_long(-1)
        + avro_long(3)
        + avro_string("é")
        + b"\0"
    )
    counts = (
        avro_long(2)
        + avro_string("x")
        + b"\0"
        + avro_string("y")
        + b"\x02"
        + avro_long(5)
        + b"\0"
    )
    populated, minimal, oversized = decode(
        spark,
        [
            (scalars + tags + counts + b"\x01\x02\x00\x00", schema),
            (scalars + b"\0\0\0\0", schema),
            (scalars + avro_long(2**60), schema),
        ],
    )
    assert (
        populated[:7]
        == minimal[:7]
        == ["0.5", "-1e+300", "ff", "6162", "6364", "HIGH", "19000"]
    )
    expected_nested = [
        ['"a"', "é"],
        {"x": None, "y": 5},
        {"on": True, "next": {"on": False, "next": None}},
    ]
    assert list(map(json.loads, populated[7:])) == expected_nested
    assert minimal[7:9] == ["[]", "{}"] and oversized is None


def test_invalid_avro_schema_returns_null(spark):
    schemas = [
        "not JSON",
        '"string"',
        record_schema(a="Missing"),
        record_schema(a={"type": "fixed"}),
        record_schema(a=[]),
    ]
    assert decode(spark, [(b"\0\0", schema) for schema in schemas]) == [None] * len(
        schemas
    )


@pytest.mark.parametrize("deflate", [False, True])
def test_pdf_text_operators(deflate):
    contents = [
        rb"BT /F1 9 Tf 1 2 Td (a (b) \(c\\ \351) Tj 0 -9 Td [(K) 30 (ern) -400 <776F72 64>] TJ (next) ' ET",
        b"",
        b"% (comment) Tj\n/Span <</Alt (hidden)>> BDC BT (left) Tj 50 0 Td (right) Tj ET EMC",
    ]
    assert read_text_layer(build_pdf(contents, deflate)) == [
        "a (b) (c\\ é\nKern word\nnext",
        "",
        "left right",
    ]


@pytest.mark.parametrize(
    "document",
    [
        b"",
        build_pdf([b""])[:-40],
        build_pdf([b""]) + b"/Encrypt 9 0 R",
        build_pdf([b""]).replace(b"Kids[3", b"Kids[2"),
    ],
)
def test_rejects_unreadable_pdfs(document):
    with pytest.raises((ValueError, KeyError)):
        read_text_layer(document)


def test_malformed_pdf_parsing_finishes_within_time_limit():
    # Synthetic documents with unterminated objects, streams and strings.
    start_time = time.monotonic()
    with pytest.raises(ValueError):
        read_text_layer(b"%PDF " + b"1 0 obj stream\n" * 3000 + b"1" * 200_000)
    assert read_text_layer(build_pdf([b"BT (" + rb"\(" * 100_000])) == [""]
    assert time.monotonic() - start_time < 10


def test_format_preserving_encryption_permutes_values_within_format(spark):
    cipher = FormatPreservingCipher(KEY)
    values = [f"{number // 10:02d}-{number % 10}" for number in range(1000)]
    tokens = evaluate(spark, lambda value: cipher.encrypt(value, "one"), values)
    assert sorted(tokens) == values != tokens
    assert evaluate(spark, lambda token: cipher.decrypt(token, "one"), tokens) == values
    assert evaluate(spark, lambda value: cipher.encrypt(value, "two"), values) != tokens
    assert evaluate(
        spark, lambda value: cipher.encrypt(value, "one"), [None, values[7]]
    ) == [None, tokens[7]]


def test_token_nonce_is_hmac_of_domain_and_plaintext(spark):
    (token,) = evaluate(
        spark, lambda value: TokenCipher(spark, KEY).encrypt(value, "ssn"), ["ab"]
    )
    message = hashlib.sha256(b"ssn").digest()[:8] + b"ab"
    assert (
        base64.b64decode(token)[:12]
        == hmac.digest(hmac.digest(KEY, b"nonce", "sha256"), message, "sha256")[:12]
    )


@pytest.mark.parametrize(("key", "domain"), [(KEY[::-1], "ssn"), (KEY, "card")])
def test_token_decryption_fails_with_wrong_key_or_domain(spark, key, domain):
    tokens = evaluate(
        spark, lambda value: TokenCipher(spark, KEY).encrypt(value, "ssn"), ["ab"]
    )
    with pytest.raises(PySparkException):
        evaluate(
            spark, lambda token: TokenCipher(spark, key).decrypt(token, domain), tokens
        )


def test_keys_do_not_leak_into_query_plan_or_codegen(spark, capsys):
    df = frame(spark, "value string", ("ab",)).repartition(1)
    for cipher in (TokenCipher(spark, KEY), FormatPreservingCipher(KEY)):
        encrypted_df = df.select(cipher.encrypt(col("value"), "ssn"))
        encrypted_df.collect()
        for mode in ("extended", "formatted", "codegen"):
            encrypted_df.explain(mode)
    explain_output = capsys.readouterr().out.lower()
    secrets = [
        KEY,
        *(
            hmac.digest(KEY, purpose, "sha256")
            for purpose in (b"cipher", b"nonce", b"format")
        ),
    ]
    assert "aesencrypt" in explain_output and KEY.decode() not in explain_output
    assert not any(secret[:8].hex() in explain_output for secret in secrets)


def test_pdf_indirect_content_arrays_and_forms_are_resolved_or_rejected():
    def build_document(resources):
        objects = [
            b"<</Type/Catalog/Pages 2 0 R>>",
            b"<</Type/Pages/Kids[3 0 R]>>",
            b"<</Type/Page/Contents 4 0 R%b>>" % resources,
            b"[5 0 R 6 0 R]",
            b"<<>>\nstream\nBT (before /X1 Do) Tj ET /X1 Do\nendstream",
            b"<<>>\nstream\nBT (after) Tj ET\nendstream",
            b"<</Subtype/Form>>\nstream\nBT (in the form) Tj ET\nendstream",
        ]
        return (
            b"".join(
                b"%d 0 obj\n%b\nendobj\n" % entry for entry in enumerate(objects, 1)
            )
            + b"<</Root 1 0 R>>"
        )

    assert read_text_layer(build_document(b"/Resources<</XObject<</X1 7 0 R>>>>")) == [
        "before /X1 Do\nin the form\nafter"
    ]
    with pytest.raises(ValueError, match="full PDF reader"):
        read_text_layer(build_document(b""))
