"""Tests that the inverted-index join finds the same near-duplicate groups as an all-pairs comparison."""

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadwright.errors import ConfigurationError
from loadwright.llm import jobs
from loadwright.llm.components import connected_components
from loadwright.llm.minhash import (
    compute_parity_sketches,
    count_shared_shingles,
    build_shingle_sets,
    compute_signatures,
)
from loadwright.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loadwright.plans import get_all_jobs
from tests.llm.corpora import (
    Row,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_equals_sql, assert_rows, frame, settings

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words((text or "").translate(LOWER_CASE))
    return (
        {tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def reference_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    rows: list[Row], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    keyed_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None
    ]

    def is_near_duplicate(left: set, right: set) -> bool:
        num_shared = len(left & right)
        return num_shared > 0 and Fraction(
            num_shared, len(left) + len(right) - num_shared
        ) >= Fraction(threshold)

    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(keyed_sets, 2)
        if is_near_duplicate(left, right)
    ]
    components = reference_connected_components(
        {doc_id for doc_id, _ in keyed_sets}, edges
    )
    sizes = dict(
        sorted((doc_id, len(shingle_set)) for doc_id, shingle_set in keyed_sets)
    )
    null_id_rows = [
        (None, len(shingle_set), None, True)
        for doc_id, shingle_set in shingle_sets
        if doc_id is None
    ]
    return [
        (doc_id, sizes[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    ] + null_id_rows


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.85"), (5, "0.8")])
def test_groups_match_brute_force_for_variants_chains_and_edge_cases(
    spark, size, threshold
):
    rng = random.Random(6)
    template = generate_text(rng, 120)
    chained_text = generate_text(rng, 150)
    texts = []
    for _ in range(40):
        variant = apply_random_edits(rng, template, rng.randint(1, 6))
        chained_text = apply_random_edits(rng, chained_text, 2)
        texts += [
            variant,
            apply_random_edits(rng, variant, rng.randint(0, 3)),
            chained_text,
        ]
    unique_words = [f"w{i}" for i in range(19 + size)]
    texts += [" ".join(unique_words[:end]) for end in (None, -3)] + [
        " ".join(unique_words[4:])
    ]
    texts += ["Two Words", "two\n words", "words two", "É", "é"]
    rows = [*zip(rng.sample(range(900), len(texts)), texts), *edge_case_rows()]
    config = SimilaritySettings(
        size, float(threshold), shard_documents=20, tile_documents=8
    )
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), config),
        brute_force_duplicate_groups(rows, size, threshold),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(7)
    text = generate_text(rng, 200)
    expected = [(1, text), (4, "b"), (5, None), (6, None), (None, text), (None, text)]
    docs = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text),
            (2, text),
            (3, apply_random_edits(rng, text, 1)),
            (4, "a"),
        ],
    )
    assert_rows(drop_near_duplicates(docs), documents(spark, expected))


def test_near_duplicate_job_matches_reference_sql(spark, sample):
    job = jobs.near_duplicate_documents
    assert_equals_sql(job(spark, sample.path), sample, get_all_jobs(job))


def test_minhash_collision_rate_matches_jaccard_similarity():
    rng, z_scores = random.Random(8), []
    for length in [100] * 300 + [5000] * 10:
        text = generate_text(rng, length)
        shingle_sets = build_shingle_sets(
            pa.array([text, apply_random_edits(rng, text, length // 30)]), 3
        )
        num_shared, (left_sig, right_sig) = count_shared_shingles(
            *shingle_sets
        ), compute_signatures(shingle_sets, 128)
        jaccard = num_shared / (sum(map(len, shingle_sets)) - num_shared)
        z_scores.append(
            ((left_sig == right_sig).sum() - 128 * jaccard)
            / np.sqrt(128 * jaccard * (1 - jaccard))
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_parity_sketch_distance_is_lower_bound_on_symmetric_difference():
    rng = random.Random(9)
    for length, num_edits in [(150, 0), (150, 5), (150, 100), (5000, 40), (5000, 2000)]:
        text = generate_text(rng, length)
        shingle_sets = build_shingle_sets(
            pa.array([text, apply_random_edits(rng, text, num_edits)]), 3
        )
        diff_size = len(np.setxor1d(*shingle_sets))
        hamming_distance = np.bitwise_count(
            np.bitwise_xor(*compute_parity_sketches(shingle_sets, 16))
        ).sum()
        assert min(0.7 * diff_size, 400) <= hamming_distance <= diff_size


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ConfigurationError):
        SimilaritySettings(threshold=0.1, coordinates=16)


def test_connected_components_of_graph_split_across_tasks(spark):
    rng = random.Random(9)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 150) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = connected_components(
            frame(spark, "a bigint, b bigint", *edges), edges_at_once=5
        )
    assert_rows(
        actual, [(node, min_id) for node, min_id in expected.items() if node != min_id]
    )
