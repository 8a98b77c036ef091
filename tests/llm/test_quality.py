"""Tests for the trained quality classifier and the rule-based quality filter."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from loadwright.llm import jobs
from loadwright.llm.gated_attention import GatedAttention, TrainingSettings
from loadwright.llm.passages import extract_passage_features
from loadwright.llm.quality_classifier import QualityClassifier
from loadwright.llm.quality_rules import apply_quality_rules, jensen_shannon_distance
from loadwright.llm.words import words_of
from tests.llm.corpora import documents, edge_case_rows, generate_text, words
from tests.support import assert_rows, evaluate, frame


def degrade_text(text: str) -> str:
    """Simulate low-quality text by uppercasing each word and appending exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in text.split())


def reference_quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    instances = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    model = GatedAttention.fit(
        instances, offsets, labels, TrainingSettings(hidden=3, attention=2, steps=20)
    )

    def compute_loss() -> float:
        probability = model.forward(instances, offsets).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for weights, gradient in zip(
        model.weights, model.gradients(instances, offsets, labels)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            weights[index] -= 1e-7


def test_passage_features_are_independent_of_batching():
    texts = ["same same", "same", *(text for _, text in edge_case_rows())]
    unbatched_features = [
        extract_passage_features(pa.array([text], pa.string()), 48)[0] for text in texts
    ]
    features, offsets = extract_passage_features(pa.array(texts), 48)
    assert (
        np.array_equal(features, np.concatenate(unbatched_features))
        and np.isfinite(features).all()
    )
    assert np.diff(offsets).tolist() == [
        max(1, math.ceil(len(words(text)) / 48)) for text in texts
    ]


def test_attention_peaks_on_degraded_passage(spark):
    rng, rows = random.Random(12), []
    for i in range(240):
        passages = [generate_text(rng, 48) for _ in range(8)]
        if i % 2:
            passages[i % 7] = degrade_text(passages[i % 7])
        rows.append((i, " ".join(passages)))
    labels = [(i, 1 - i % 2) for i in range(200)]
    labels += [(None, 1), (3, None), (5, 0), (1000, 1), (7777, 0)]
    docs = documents(spark, [*rows, *edge_case_rows()])
    classifier = QualityClassifier.fit(
        docs, frame(spark, "doc_id bigint, quality int", *labels), max_passages=1500
    )
    scored = docs.select(
        "doc_id", classifier.score("text"), classifier.attention("text")
    ).collect()
    assert len(scored) == docs.count()
    for doc_id, score, attention in scored:
        assert 0 <= score <= 1 and sum(attention) == pytest.approx(1)
        if doc_id in range(200, 240):
            assert (
                (score < 0.3 and np.argmax(attention) == doc_id % 7)
                if doc_id % 2
                else score > 0.7
            )


def test_accuracy_on_held_out_labels(spark, sample):
    scored = {
        row.doc_id: row
        for row in jobs.document_quality_scores(spark, sample.path).collect()
    }
    assert len(scored) == len(sample.rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored.values()
    )
    held_out = [row for row in sample.rows("labels") if scored[row["doc_id"]].held_out]
    for quality, min_recall in ((0, 0.75), (1, 0.95)):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_held_out_labels_do_not_affect_scores(spark, small, made):
    made.copy("documents")
    labels = small.rows("labels")
    made.add(
        "labels",
        [
            row if zlib.crc32(b"%d" % row["doc_id"]) % 5 else {**row, "quality": 0}
            for row in labels
        ],
    )
    assert_rows(
        jobs.document_quality_scores(spark, made.path),
        jobs.document_quality_scores(spark, small.path),
    )


def test_jensen_shannon_distance(spark):
    pairs = frame(
        spark,
        "a array<int>, b array<int>",
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 0], [1, 1]),
    )
    distances = [
        row[0]
        for row in pairs.select(jensen_shannon_distance(col("a"), col("b"))).collect()
    ]
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_quality_rules_keep_prose_and_reject_outliers(spark):
    rng = random.Random(13)
    clean = [generate_text(rng, length) for length in range(20, 620, 10)]
    keywords = " ".join(
        word for word in generate_text(rng, 400).split() if len(word) > 4
    )
    outliers = [
        degrade_text(generate_text(rng, 100)),
        generate_text(rng, 200).replace(" ", " | "),
        keywords,
    ]
    phrase = generate_text(rng, 9)
    repetitive = [
        f"{phrase} {generate_text(rng, gap)} {phrase}" for gap in (41, 42)
    ] + ["a " * 9, "a\n\na\n \n \na\r\na"]
    rows = [(*row, "xx") for row in enumerate([*clean, *outliers, *repetitive])] + [
        (*row, None) for row in edge_case_rows()
    ]
    rows.append(
        (500, degrade_text(generate_text(rng, 100)), "too rare for a reference")
    )

    results = apply_quality_rules(documents(spark, rows, "lang string")).collect()
    assert_rows(
        [row[:7] for row in results],
        [(doc_id, *reference_quality_counts(text)) for doc_id, text, _ in rows],
    )
    passed_by_id = {row.doc_id: row.kept for row in results}
    assert [passed_by_id[doc_id] for doc_id in range(len(clean) + 5)] == [True] * len(
        clean
    ) + [False] * 4 + [True]
    assert passed_by_id[500] and not any(
        row.kept and row.base_failed for row in results
    )


def test_words_split_only_on_ascii_whitespace(spark):
    texts = [
        " a  b ",
        "\t\n\v\f\r",
        "a\r\nb\xa0c\u2003d",
        *(text for _, text in edge_case_rows()),
    ]
    assert evaluate(spark, words_of, texts) == [words(text) for text in texts]


def test_partial_hash_collisions_are_not_counted_as_repeated_ngrams(spark):
    # With this many distinct n-grams, about ten pairs collide on any given 32 bits of the hash.
    text = " ".join(str(i % 300_000) for i in range(300_010))
    (result,) = apply_quality_rules(
        documents(spark, [(1, text, "xx")], "lang string")
    ).collect()
    assert (result.n_words, result.n_repeat_words) == (300_010, 20)


def test_quality_rules_job_matches_reference_counts_and_labels(spark, sample):
    results = {
        row.doc_id: row
        for row in jobs.document_quality_rules(spark, sample.path).collect()
    }
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"]))
        for row in sample.rows("documents")
    ]
    assert_rows([row[:7] for row in results.values()], expected)
    passed_base_rules = [
        row for row in sample.rows("labels") if not results[row["doc_id"]].base_failed
    ]
    for quality, min_recall in ((0, 0.7), (1, 0.98)):
        predictions = [
            results[row["doc_id"]].kept
            for row in passed_base_rules
            if row["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions)
