"""Test repeated word and byte removal against brute-force comparison of all windows."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import jobs
from loadwright.llm.stretches import choose_anchors
from loadwright.llm.suffix_arrays import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    remove_repeated_bytes,
)
from loadwright.llm.suffix_trees import Subtrees, remove_repeated_words
from loadwright.plans import get_all_jobs
from tests.llm.corpora import (
    Row,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_equals_sql, assert_rows, executed_plan

# With these limits, any anchor that occurs a few times exceeds the group size and must be extended.
TINY_GROUP, TINY_SHARD = 3, 30_000


def repetitive_rows() -> list[Row]:
    rng = random.Random(4)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 40)
    texts = [
        original,
        original,
        *(apply_random_edits(rng, original, edits) for edits in range(1, 12)),
    ]
    texts += [
        f"{generate_text(rng, count)} {passage}\n{generate_text(rng, 30 - count)}"
        for count in range(30)
    ]
    texts += [" ".join(passage.split()[:count]) for count in (34, 35, 36)] + [
        passage[:size] for size in (49, 50, 51)
    ]
    texts += ["".join(rng.choices(["a ", "b "], [9, 1], k=300)) for _ in range(10)]
    texts += [
        generate_text(rng, 36) * 2,
        f"{generate_text(rng, 50)} " * 2,
        passage.replace(" ", " \t\n"),
    ]
    texts += ["é" * 40, "è" * 40]
    return [
        *zip(rng.sample(range(500), len(texts)), texts),
        (None, original),
        *edge_case_rows(),
    ]


def window_coverage_mask(size: int, starts: list[int], window: int) -> list[bool]:
    mask = [False] * size
    for start in starts:
        mask[start : start + window] = [True] * window
    return mask


def runs(mask: list[bool]) -> list[tuple[int, int]]:
    groups = [
        list(indices)
        for masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if masked
    ]
    return [(indices[0], indices[-1] + 1) for indices in groups]


def reference_word_dedup(rows: list[Row], window: int) -> list[tuple]:
    tokenized = [words(text) for _, text in rows]
    ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for (doc_id, _), tokens, doc_ngrams in zip(rows, tokenized, ngrams):
        mask = window_coverage_mask(
            len(tokens),
            [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1],
            window,
        )
        results.append(
            (
                doc_id,
                len(tokens),
                sum(mask),
                runs(mask),
                [word for word, masked in zip(tokens, mask) if not masked],
            )
        )
    return results


def reference_byte_dedup(rows: list[Row], length: int) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        offsets = range(len(data) - length + 1)
        duplicate_offsets = [
            i
            for i in offsets
            if first_doc_ids.setdefault(data[i : i + length], doc_id) != doc_id
        ]
        mask = window_coverage_mask(len(data), duplicate_offsets, length)
        deduplicated = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results.append((doc_id, len(data), sum(mask), runs(mask), deduplicated))
    return results


@pytest.mark.parametrize(
    ("window", "limit"),
    [(35, 8192), (35, TINY_GROUP), (12, TINY_GROUP), (3, TINY_GROUP)],
)
def test_word_dedup_matches_reference(spark, window, limit):
    rows = repetitive_rows()
    cleaned_df = remove_repeated_words(
        documents(spark, rows), window, max_suffixes=limit, shard_bytes=TINY_SHARD
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), words(row.text))
        for row in cleaned_df.collect()
    ]
    assert_rows(actual, reference_word_dedup(rows, window))


def test_word_dedup_preserves_remaining_whitespace(spark):
    rows = [(1, " one\n\ntwo a b c\tthree\n"), (2, "a  b\nc"), (3, "A b c")]
    cleaned_df = remove_repeated_words(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert_rows(cleaned_df, [(1, " one\n\ntwo three\n"), (2, ""), (3, "A b c")])


@pytest.mark.parametrize(
    ("length", "limit"), [(50, 8192), (50, TINY_GROUP), (17, TINY_GROUP)]
)
def test_byte_dedup_matches_reference(spark, length, limit):
    rows = repetitive_rows()
    size_limits = {
        "bucket_suffixes": 500,
        "max_group": limit,
        "shard_bytes": TINY_SHARD,
    }
    cleaned_df = remove_repeated_bytes(documents(spark, rows), length, **size_limits)
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept))
        for row in cleaned_df.collect()
    ]
    assert_rows(actual, reference_byte_dedup(rows, length))


def test_word_dedup_job_matches_sql(spark, sample):
    job = jobs.repeated_word_removal
    assert_equals_sql(job(spark, sample.path), sample, get_all_jobs(job))


def test_byte_dedup_job_matches_reference(spark, sample):
    results = reference_byte_dedup(
        [(row["doc_id"], row["text"]) for row in sample.rows("documents")], 50
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(data).hexdigest())
        for *counts, spans, data in results
    ]
    assert_rows(jobs.repeated_byte_removal(spark, sample.path), expected)


def test_word_dedup_job_scans_input_once(spark, small):
    assert (
        executed_plan(jobs.repeated_word_removal(spark, small.path)).count("FileScan")
        == 1
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 70, b"ab" * 40, b"\0" * 33]),
        min_size=1,
        max_size=12,
    )
)
def test_suffixes_are_sorted_in_bounded_buckets(chunks):
    text = b"".join(chunks)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
            np.arange(len(text)), 40
        )
    )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= 40


def test_internal_nodes_have_expected_depths_and_leaves():
    tree = Subtrees(
        np.array([[1, 2, 3, 4], [7, 7, 7, 7], [1, 2, 3, 5], [1, 2, 6, 6], [1, 9, 9, 9]])
    )
    assert [
        (nodes.depth, nodes.leaves.tolist()) for nodes in tree.internal_nodes(2)
    ] == [(2, [0, 2, 3]), (3, [0, 2])]


def test_anchors_depend_only_on_window_content_and_have_low_density():
    values = np.random.default_rng(5).integers(256, size=5000)
    offsets = choose_anchors(values, 50, 28)
    assert offsets[:300].tolist() == [
        choose_anchors(values[i : i + 50], 50, 28)[0] for i in range(300)
    ]
    assert (
        offsets.max() <= 22
        and len(set(offsets + np.arange(len(offsets)))) < len(offsets) / 13
    )
