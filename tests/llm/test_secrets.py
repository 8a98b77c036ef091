"""Secret scans. Every key, token and password in this file is made up for the tests."""

import hashlib
import random
import re
import string

import pytest

from loadwright.llm import jobs
from loadwright.llm.secret_scan import (
    RandomnessModel,
    build_labelled_samples,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpora import documents, edge_case_rows
from tests.support import assert_rows, evaluate, frame

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "TOKEN",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        "\n",
        "'",
        '"',
        "🚚",
        "é",
    ],
    *[
        "abcde",
        "abcdef",
        "AKIA",
        "ABCDEFGH12345678",
        "0123456789ab",
        "0123456789a",
        "token=",
        "secret: ",
    ],
]


def plain_spans(text: str | None) -> list[tuple[int, int, str]]:
    matches = [
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, small):
    return RandomnessModel.train(
        build_labelled_samples(spark.read.parquet(f"{small.path}/documents.parquet"))
    )


def test_known_secret_formats_match_reference_regexes(spark, model):
    rng = random.Random(15)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    texts += [
        "token=token = abcdefg",
        "é token=abcdef " * 3000,
        *(text for _, text in edge_case_rows()),
    ]
    actual = evaluate(spark, lambda text: find_secret_spans(text, model), texts)
    assert [
        [tuple(span) for span in spans if span.kind != "random"] for spans in actual
    ] == list(map(plain_spans, texts))


def test_randomness_model_distinguishes_keys_from_identifiers(spark, model):
    rng = random.Random(16)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    names = "getElementsByTagName MAX_CONNECTION_POOL_SIZE internationalization very-long-hyphenated-phrase".split()
    names += [
        "AbstractSingletonProxyFactory",
        "sha256_digest_length",
        "2024-01-15T10-30-00",
        "-" * 40,
        "x" * 40,
    ]
    actual = evaluate(
        spark,
        lambda text: find_secret_spans(text, model),
        [f"🚚 {token} é" for token in [*keys, *names]],
    )
    assert sum(
        spans == [(2, 34, "random")] for spans in actual[: len(keys)]
    ) >= 0.9 * len(keys)
    assert actual[len(keys) :] == [[]] * len(names)


def test_randomness_scores_follow_training_labels(spark):
    rows = [
        ("ab" * 500, True),
        ("aabb" * 250, False),
        ("aaaa" * 250, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    trained_model = RandomnessModel.train(
        frame(spark, "sample string, is_random boolean", *rows)
    )
    alternating_score, doubled_score = evaluate(
        spark, trained_model.mean_ratio, ["abababab", "aabbaabb"]
    )
    assert alternating_score > 0 > doubled_score


def test_redaction_replaces_overlapping_secrets_once(spark, model):
    redactions = {
        f"é🚚 token={'0f' * 20} and AKIA{'Q7' * 8}": "é🚚 [SECRET] and [SECRET]",
        "password:hunter22\nZx8Qp2Lm9Vt4Rk7WaB3d.": "[SECRET]\n[SECRET].",
    }
    unchanged = [(*row, -1) for row in edge_case_rows()]
    docs_df = documents(
        spark, [*((1, text, -1) for text in redactions), *unchanged], "n_chars bigint"
    )
    expected = [*((1, text, len(text)) for text in redactions.values()), *unchanged]
    assert_rows(
        redact_secrets(docs_df, model, length_column="n_chars"),
        documents(spark, expected, "n_chars bigint"),
    )


def test_secrets_job_reports_known_formats_with_few_false_positives(spark, sample):
    actual = jobs.document_secrets(spark, sample.path).collect()
    expected = []
    spans_by_doc = {
        row.doc_id: [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        for row in actual
    }
    for row in sample.rows("documents"):
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
        assert ",".join(spans_by_doc[row["doc_id"]]) == serialized_spans
    assert_rows([row[:5] for row in actual], expected)
    assert sum(row.n_random for row in actual) <= len(actual) / 200
